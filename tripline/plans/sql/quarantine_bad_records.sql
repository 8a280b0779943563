WITH own (topic, codes) AS (VALUES
    ('login_logs', ['4624', '4625', '4634']),
    ('process_creation_logs', ['4688']),
    ('privileges_logs', ['4672']),
    ('user_create_logs', ['4720']),
    ('system_install_logs', ['4697']),
    ('registry_key_logs', ['4657'])
)
SELECT record_id, topic,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN value_type IS NULL THEN 'not_json'
        WHEN body IS NULL THEN 'not_object'
        WHEN NOT list_contains(codes, coalesce(EventCode, '')) THEN 'bad_code'
        WHEN topic = 'registry_key_logs' THEN NULL
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN topic != 'system_install_logs' AND ComputerName IS NULL THEN 'no_host'
    END AS reason,
    payload
FROM {{messages}}
JOIN own USING (topic)
WHERE reason IS NOT NULL
