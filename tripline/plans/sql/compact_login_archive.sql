SELECT first(event_id ORDER BY arrived_at, event_id) AS event_id, min(arrived_at) AS arrived_at,
    event_code, event_time, event_type, computer_name, src_ip, geo, success, logon_type,
    count(*) AS copies
FROM login_events l
GROUP BY event_code, event_time, event_type, computer_name, src_ip, geo, success, logon_type,
    CASE WHEN event_time IS NULL THEN l.event_id END
