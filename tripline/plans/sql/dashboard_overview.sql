WITH titles (topic, display_name) AS (VALUES
    ('login_logs', 'User Login Events'),
    ('process_creation_logs', 'Process Creation Events'),
    ('system_install_logs', 'Software Install Events'),
    ('user_create_logs', 'User Account Creation'),
    ('proc_login', 'Suspicious Process Logins'),
    ('geo_login', 'Suspicious Geolocation Alerts'),
    ('proc_exec', 'Suspicious Process Execution')
), summary AS (
    SELECT topic, display_name, count(record_id) AS total, count(*) FILTER (suspicious) AS suspicious
    FROM titles
    LEFT JOIN (
        SELECT * FROM {{recent_records}} JOIN {{flag_suspicious_records}} USING (record_id, topic)
    ) USING (topic)
    GROUP BY topic, display_name
)
SELECT *, 7 AS topic_count, sum(total) OVER ()::BIGINT AS grand_total,
    sum(suspicious) OVER ()::BIGINT AS grand_suspicious
FROM summary
