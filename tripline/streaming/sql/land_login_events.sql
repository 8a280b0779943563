SELECT record_id, EventCode AS event_code, "timestamp" AS time_text, event_type,
    ComputerName AS computer_name, src_ip, geo, success, body ->> 'LogonType' AS logon_type,
    event_time
FROM {{messages}}
WHERE topic = 'login_logs' AND body IS NOT NULL
