SELECT event_id, computer_name, src_ip, logon_type, event_time AS start_time,
    lead(event_time) OVER in_time AS end_time,
    lead(CASE event_code WHEN '4624' THEN 'logon' ELSE 'logoff' END) OVER in_time AS ended_by,
    (epoch_us(end_time) - epoch_us(event_time)) / 1e6 AS duration_seconds
FROM {{logins}}
WHERE computer_name IS NOT NULL AND event_time IS NOT NULL
    AND (event_code = '4634' OR (event_code = '4624' AND logon_type IN ('2', '10')))
WINDOW in_time AS (PARTITION BY computer_name ORDER BY event_time, event_id)
QUALIFY event_code = '4624'
