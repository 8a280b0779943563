WITH failures AS (
    SELECT *, start_time + INTERVAL 2 MINUTE AS end_time,
        arrived_at < TIMESTAMPTZ '2026-04-03 00:00:00+00' AS in_first_run,
        max(event_time) FILTER (in_first_run) OVER () - INTERVAL 5 MINUTE AS first_mark,
        max(event_time) OVER () - INTERVAL 5 MINUTE AS second_mark
    FROM {{failure_messages_in_windows}}
    JOIN topic_records USING (record_id)
), judged AS (
    SELECT *, CASE WHEN end_time <= first_mark THEN 1 ELSE 2 END AS run_no FROM failures
)
SELECT src_ip, start_time, end_time, count(*) AS failed_count, run_no
FROM judged
WHERE end_time <= second_mark AND (in_first_run OR run_no = 2)
GROUP BY ALL
HAVING count(*) >= 5
