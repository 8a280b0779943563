SELECT record_id, EventCode, "timestamp", event_type, ComputerName,
    body ->> 'NewProcessName' AS NewProcessName,
    body ->> 'ProcessCreator' AS ProcessCreator,
    body ->> 'ProcessCommandLine' AS ProcessCommandLine,
    event_time
FROM {{messages}}
WHERE topic = 'process_creation_logs'
