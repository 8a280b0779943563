SELECT ComputerName AS computer_name,
    count(*) FILTER (topic = 'login_logs' AND NOT success) AS failed_logins,
    count(*) FILTER (topic = 'process_creation_logs') AS process_starts,
    count(*) FILTER (topic = 'privileges_logs') AS privilege_count,
    max(arrived_at) AS last_arrival,
    max(event_time) FILTER (topic = 'login_logs' AND success) AS last_login_time,
    last(src_ip ORDER BY event_time, record_id)
        FILTER (topic = 'login_logs' AND success AND event_time IS NOT NULL) AS last_login_ip
FROM {{messages}}
WHERE topic IN ('login_logs', 'process_creation_logs', 'privileges_logs') AND ComputerName IS NOT NULL
GROUP BY ComputerName
