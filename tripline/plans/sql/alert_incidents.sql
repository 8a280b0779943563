WITH gaps AS (
    SELECT *,
        event_time > INTERVAL 10 MINUTE
            + lag(event_time) OVER (PARTITION BY computer_name ORDER BY event_time) AS opens
    FROM {{host_alerts}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY computer_name ORDER BY event_time) AS number
    FROM gaps
)
SELECT computer_name, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) FILTER (kind = 'geo') AS geo_alerts,
    count(*) FILTER (kind = 'process') AS process_alerts,
    count(*) FILTER (kind = 'privilege') AS privilege_alerts
FROM numbered
GROUP BY computer_name, number
