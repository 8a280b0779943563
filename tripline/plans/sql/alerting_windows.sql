-- The archive's windows with at least five failures of one source.
SELECT src_ip, start_time, start_time + INTERVAL 2 MINUTE AS end_time, count(*) AS failed_count
FROM {{failures_in_windows}}
GROUP BY src_ip, start_time
HAVING count(*) >= 5
