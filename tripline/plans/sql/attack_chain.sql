WITH second_stage AS (
    SELECT l.event_id, l.computer_name, l.event_time AS rdp_time, min(p.event_time) AS priv_time
    FROM {{remote_logons}} l
    JOIN privilege_events p ON p.computer_name = l.computer_name
        AND p.event_time BETWEEN l.event_time AND l.event_time + INTERVAL 1 HOUR
    GROUP BY ALL
), third_stage AS (
    SELECT c.*, min(p.event_time) AS process_time
    FROM second_stage c
    LEFT JOIN (SELECT * FROM {{processes}} SEMI JOIN {{standard_rules}} USING (parent)) p
        ON p.computer_name = c.computer_name
        AND p.event_time BETWEEN priv_time AND rdp_time + INTERVAL 1 HOUR
    GROUP BY ALL
), fourth_stage AS (
    SELECT c.*, min(a.event_time) AS account_time
    FROM third_stage c
    LEFT JOIN account_events a ON a.computer_name = c.computer_name
        AND a.account_privileges = 'Local Admin'
        AND a.event_time BETWEEN process_time AND rdp_time + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, CASE WHEN process_time IS NULL THEN 2 WHEN account_time IS NULL THEN 3 ELSE 4 END AS stages
FROM fourth_stage
