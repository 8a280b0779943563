WITH attempts AS (
    SELECT *, make_timestamptz(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
        count(*) FILTER (NOT success) OVER (PARTITION BY src_ip, hour_start, computer_name) AS on_host
    FROM {{logins}}
    WHERE src_ip IS NOT NULL AND computer_name IS NOT NULL AND event_time IS NOT NULL
)
SELECT src_ip, hour_start,
    count(DISTINCT computer_name) FILTER (NOT success) AS failed_hosts,
    count(*) FILTER (NOT success) AS failures,
    max(on_host) AS max_per_host,
    coalesce(list_sort(list(DISTINCT computer_name) FILTER (success)), []) AS entered_hosts
FROM attempts
GROUP BY src_ip, hour_start
HAVING failed_hosts >= 5
