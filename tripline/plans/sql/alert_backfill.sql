SELECT 'rdp_privilege_correlation' AS alert_type, 'high' AS severity, priv_time AS alert_time,
    event_id, privilege_event_id, computer_name, src_ip, NULL::BIGINT AS failed_count
FROM {{escalation_pairs}}
UNION ALL
SELECT 'geo_violation', 'high', event_time, event_id, NULL, computer_name, src_ip, NULL
FROM {{logins}} WHERE geo NOT IN {{allowed_countries}}
UNION ALL
SELECT 'process_rule', severity, event_time, event_id, NULL, computer_name, NULL, NULL
FROM {{processes}} JOIN {{standard_rules}} USING (parent)
UNION ALL
SELECT 'bruteforce_attempt', 'critical', end_time, NULL, NULL, NULL, src_ip, failed_count
FROM {{alerting_windows}}
