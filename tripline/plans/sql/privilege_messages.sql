SELECT record_id, EventCode, "timestamp", event_type, ComputerName,
    body ->> 'AccountName' AS AccountName, body ->> 'Privilege' AS Privilege, event_time
FROM {{messages}}
WHERE topic = 'privileges_logs'
