WITH named AS (
    SELECT *,
        CASE json_type(body, '$.AccountName')
            WHEN 'ARRAY' THEN json_extract_string(body, '$.AccountName[*]')
            WHEN 'VARCHAR' THEN [body ->> 'AccountName']
            ELSE []
        END AS accounts
    FROM {{messages}}
    WHERE topic = 'privileges_logs' AND body IS NOT NULL
), numbered AS (
    SELECT *, unnest(generate_series(least(1, len(accounts)), len(accounts)))::INTEGER AS account_no
    FROM named
)
SELECT record_id, account_no, accounts[account_no] AS account_name, ComputerName AS computer_name,
    body ->> 'Privilege' AS privilege_name, event_time
FROM numbered
