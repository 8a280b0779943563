SELECT record_id, EventCode, "timestamp", event_type, ComputerName, src_ip, geo, success,
    body ->> 'LogonType' AS LogonType, event_time
FROM {{messages}}
WHERE topic = 'login_logs'
