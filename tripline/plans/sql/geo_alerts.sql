SELECT src_ip, "timestamp", geo, 'geo_violation' AS alert_type, 'high' AS severity
FROM {{login_messages}}
WHERE geo NOT IN {{allowed_countries}}
