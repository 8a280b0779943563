WITH events AS (
    SELECT computer_name, 'login' AS event_kind, event_id, event_time, arrived_at, src_ip AS detail
    FROM login_events
    UNION SELECT computer_name, 'process', event_id, event_time, arrived_at, new_process_name
    FROM process_events
    UNION SELECT computer_name, 'privilege', event_id, event_time, arrived_at, privilege_name
    FROM privilege_events
    UNION SELECT computer_name, 'account', event_id, event_time, arrived_at, new_account_name
    FROM account_events
    UNION SELECT account_name, 'install', event_id, event_time, arrived_at, service_name
    FROM install_events
)
SELECT computer_name,
    row_number() OVER (
        PARTITION BY computer_name ORDER BY coalesce(event_time, arrived_at), event_kind, event_id
    ) AS seq_no,
    event_kind, event_id, coalesce(event_time, arrived_at) AS happened_at, detail
FROM events
WHERE computer_name IS NOT NULL
