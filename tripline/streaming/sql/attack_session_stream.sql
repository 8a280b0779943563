WITH gaps AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY src_ip ORDER BY event_time) + INTERVAL 2 MINUTE
            AS opens
    FROM {{failed_login_messages}}
    WHERE event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip ORDER BY event_time) AS number
    FROM gaps
)
SELECT src_ip, min(event_time) AS first_failure, max(event_time) AS last_failure,
    count(*) AS failed_count, count(DISTINCT ComputerName) AS hosts
FROM numbered
GROUP BY src_ip, number
HAVING count(*) >= 5 AND last_failure + INTERVAL 7 MINUTE <= (SELECT max(event_time) FROM gaps)
