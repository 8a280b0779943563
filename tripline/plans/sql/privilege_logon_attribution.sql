SELECT p.event_id, p.computer_name, p.event_time AS priv_time, l.event_id AS logon_event_id,
    l.event_time AS logon_time, l.src_ip, l.logon_type
FROM {{privileges}} p
LEFT JOIN {{logins}} l ON l.event_code = '4624' AND l.computer_name = p.computer_name
    AND l.event_time <= p.event_time
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY l.event_time DESC, l.event_id DESC) = 1
