WITH event_topics AS (
    SELECT unnest([
        'login_logs', 'process_creation_logs', 'privileges_logs', 'user_create_logs',
        'system_install_logs', 'registry_key_logs'
    ]) AS topic
), summary AS (
    SELECT topic, count(record_id) AS total, count(*) FILTER (suspicious) AS suspicious
    FROM event_topics LEFT JOIN {{flag_suspicious_records}} USING (topic)
    GROUP BY topic
    UNION ALL SELECT 'geo_login', count(*), count(*) FROM {{geo_alert_stream}}
    UNION ALL SELECT 'proc_login', count(*), count(*) FROM {{brute_force_alert_stream}}
    UNION ALL SELECT 'proc_exec', count(*), count(*) FROM {{process_alert_stream}}
    UNION ALL SELECT 'rdp_priv', count(*), count(*) FROM {{rdp_privilege_alert_stream}}
)
SELECT *, round_even(100 * suspicious / nullif(total, 0), 0)::INTEGER AS suspicion_rate FROM summary
