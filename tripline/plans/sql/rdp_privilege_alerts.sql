SELECT ComputerName, rdp_time, event_time AS priv_time,
    'rdp_privilege_correlation' AS alert_type, 'high' AS severity, 'T1078' AS mitre_technique
FROM {{rdp_logon_messages}}
JOIN {{privilege_messages}} USING (ComputerName)
WHERE event_time BETWEEN rdp_time AND rdp_time + INTERVAL 600 SECOND
