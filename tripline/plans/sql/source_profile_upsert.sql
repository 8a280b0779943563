SELECT src_ip, count(*) AS events,
    count(*) FILTER (NOT success) AS failures,
    count(*) FILTER (success) AS successes,
    count(DISTINCT computer_name) AS hosts,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    last(geo ORDER BY event_time, event_id) FILTER (geo IS NOT NULL AND event_time IS NOT NULL)
        AS last_geo
FROM {{logins}}
WHERE src_ip IS NOT NULL
GROUP BY src_ip
