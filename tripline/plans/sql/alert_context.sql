WITH events AS (
    SELECT computer_name, event_time, success::VARCHAR AS kind, event_id FROM {{logins}}
    UNION ALL SELECT computer_name, event_time, 'privilege', event_id FROM {{privileges}}
    UNION ALL SELECT computer_name, event_time, 'process', event_id FROM {{processes}}
)
SELECT a.event_id, a.computer_name, a.event_time,
    count(*) FILTER (kind = 'false') AS failed_logins,
    count(*) FILTER (kind = 'true') AS successful_logins,
    count(*) FILTER (kind = 'privilege') AS privilege_count,
    count(*) FILTER (kind = 'process' AND e.event_id != a.event_id) AS other_processes
FROM {{processes}} a
LEFT JOIN events e ON e.computer_name = a.computer_name
    AND e.event_time BETWEEN a.event_time - INTERVAL 600 SECOND AND a.event_time + INTERVAL 600 SECOND
WHERE a.parent = 'chrome.exe'
GROUP BY ALL
