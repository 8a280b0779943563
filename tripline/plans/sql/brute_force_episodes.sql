WITH gaps AS (
    SELECT *, start_time > lag(end_time) OVER (PARTITION BY src_ip ORDER BY start_time) AS opens
    FROM {{alerting_windows}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip ORDER BY start_time) AS number
    FROM gaps
), episodes AS (
    SELECT src_ip, min(start_time) AS start_time, max(end_time) AS end_time, count(*) AS windows,
        max(failed_count) AS peak_count
    FROM numbered
    GROUP BY src_ip, number
)
SELECT e.*, count(*) AS failures, count(DISTINCT computer_name) AS hosts
FROM episodes e
JOIN {{failures}} f ON f.src_ip IS NOT DISTINCT FROM e.src_ip
    AND event_time >= start_time AND event_time < end_time
GROUP BY ALL
