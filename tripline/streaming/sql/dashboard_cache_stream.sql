SELECT topic, record_id, arrived_at, payload, coalesce(json_valid(payload), false) AS is_json
FROM {{recent_records}}
WHERE topic IN (
    'login_logs', 'process_creation_logs', 'system_install_logs', 'user_create_logs', 'proc_login',
    'geo_login', 'proc_exec'
)
