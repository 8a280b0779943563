-- Each event of the six archive tables once, with its host and the label that rule mining gives it.
SELECT 'login' AS event_kind, event_id, arrived_at, event_time, computer_name AS host,
    concat('login:', event_code, ':', logon_type) AS label
FROM login_events
UNION SELECT 'process', event_id, arrived_at, event_time, computer_name,
    concat('process:', lower(string_split(new_process_name, '\')[-1]))
FROM process_events
UNION SELECT 'privilege', event_id, arrived_at, event_time, computer_name, 'privilege' FROM privilege_events
UNION SELECT 'account', event_id, arrived_at, event_time, computer_name, 'account' FROM account_events
UNION SELECT 'install', event_id, arrived_at, event_time, account_name, 'install' FROM install_events
UNION SELECT 'registry', event_id, arrived_at, NULL, NULL, NULL FROM registry_events
