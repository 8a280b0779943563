SELECT * FROM {{rdp_privilege_alerts}}
