SELECT *
FROM {{brute_force_alerts}}
WHERE end_time + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM {{failed_login_messages}})
