SELECT l.event_id AS logon_event_id, p.event_id AS privilege_event_id, host_key,
    l.computer_name AS logon_host, p.computer_name AS privilege_host,
    l.event_time AS rdp_time, p.event_time AS priv_time
FROM (SELECT *, translate(lower(computer_name), '- ', '') AS host_key FROM {{remote_logons}}) l
JOIN (SELECT *, translate(lower(computer_name), '- ', '') AS host_key FROM {{privileges}}) p
    USING (host_key)
WHERE host_key != '' AND l.computer_name != p.computer_name
    AND p.event_time BETWEEN l.event_time AND l.event_time + INTERVAL 600 SECOND
