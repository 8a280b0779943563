WITH failures AS (
    SELECT * FROM {{failure_messages_in_windows}}
    WHERE ComputerName IS NOT NULL AND src_ip IS NOT NULL
)
SELECT ComputerName AS computer_name, start_time, start_time + INTERVAL 2 MINUTE AS end_time,
    count(DISTINCT src_ip) AS sources, count(*) AS failed_count
FROM failures
WHERE start_time + INTERVAL 7 MINUTE <= (SELECT max(event_time) FROM failures)
GROUP BY ComputerName, start_time
HAVING sources >= 5
