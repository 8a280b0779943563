WITH logons AS (
    SELECT * FROM {{login_messages}} WHERE EventCode = '4624' AND ComputerName IS NOT NULL
), granted AS (
    SELECT * FROM {{privilege_messages}} WHERE ComputerName IS NOT NULL
)
SELECT record_id, ComputerName AS computer_name, event_time AS priv_time, Privilege AS privilege_name
FROM granted p
WHERE event_time + INTERVAL 5 MINUTE < (SELECT max(event_time) FROM logons)
    AND event_time + INTERVAL 5 MINUTE < (SELECT max(event_time) FROM granted)
    AND NOT EXISTS (
        SELECT 1 FROM logons l
        WHERE l.ComputerName = p.ComputerName
            AND l.event_time BETWEEN p.event_time - INTERVAL 8 HOUR AND p.event_time
    )
