SELECT computer_name,
    count(*) FILTER (severity = 'critical') AS critical_alerts,
    count(*) FILTER (severity = 'high') AS high_alerts,
    count(DISTINCT kind)::INTEGER AS alert_kinds,
    max(event_time) AS last_alert,
    rank() OVER (ORDER BY critical_alerts DESC, high_alerts DESC) AS risk_rank
FROM {{host_alerts}}
GROUP BY computer_name
