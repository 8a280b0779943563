-- Each archived remote logon with each privilege event on its host in the next ten minutes.
SELECT l.*, p.event_id AS privilege_event_id, p.event_time AS priv_time, p.privilege_name,
    p.account_names
FROM {{remote_logons}} l
JOIN {{privileges}} p ON p.computer_name = l.computer_name
    AND p.event_time BETWEEN l.event_time AND l.event_time + INTERVAL 600 SECOND
