WITH uses AS (
    SELECT DISTINCT event_id, computer_name, event_time, lower(unnest(account_names)) AS account
    FROM privilege_events
)
SELECT a.event_id, a.computer_name, new_account_name, a.event_time AS created_at,
    count(u.event_id) AS uses, min(u.event_time) AS first_use
FROM (SELECT DISTINCT * FROM account_events WHERE account_privileges = 'Local Admin') a
LEFT JOIN uses u ON u.computer_name = a.computer_name AND account = lower(new_account_name)
    AND u.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 24 HOUR
GROUP BY ALL
