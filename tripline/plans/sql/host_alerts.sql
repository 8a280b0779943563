-- One row per alerting event on a host.
SELECT * FROM (
    SELECT event_id, computer_name, event_time, 'geo' AS kind, 'high' AS severity
    FROM {{logins}} WHERE geo NOT IN {{allowed_countries}}
    UNION ALL
    SELECT event_id, computer_name, event_time, 'process', severity
    FROM {{processes}} JOIN {{standard_rules}} USING (parent)
    UNION ALL
    SELECT DISTINCT privilege_event_id, computer_name, priv_time, 'privilege', 'high'
    FROM {{escalation_pairs}}
)
WHERE computer_name IS NOT NULL AND event_time IS NOT NULL
