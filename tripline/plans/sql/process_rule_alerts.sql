SELECT * EXCLUDE (record_id, event_time, parent, child)
FROM {{process_messages}}
JOIN {{standard_rules}} ON lower(ProcessCreator) = parent
