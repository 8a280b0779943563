WITH fields (topic, host_field, subject_field, detail_field) AS (VALUES
    ('login_logs', '/ComputerName', '/src_ip', '/geo'),
    ('process_creation_logs', '/ComputerName', '/ProcessCreator', '/NewProcessName'),
    ('privileges_logs', '/ComputerName', '/AccountName', '/Privilege'),
    ('user_create_logs', '/ComputerName', '/new_account_name', '/Privileges'),
    ('system_install_logs', '/AccountName', '/Security ID', '/ServiceName'),
    ('registry_key_logs', NULL, '/Account Name', '/Object Name')
)
SELECT record_id, topic, EventCode AS event_code, coalesce(m.event_time, arrived_at) AS event_time,
    m.event_time IS NULL AS time_is_arrival,
    body ->> host_field AS computer_name,
    CASE
        WHEN topic = 'privileges_logs' AND json_type(body, '/AccountName') = 'ARRAY'
            THEN body ->> '/AccountName/0'
        ELSE body ->> subject_field
    END AS subject,
    body ->> detail_field AS detail
FROM {{messages}} m
JOIN fields USING (topic)
WHERE body IS NOT NULL
