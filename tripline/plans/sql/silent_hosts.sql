WITH heard AS (
    SELECT computer_name, arrived_at FROM login_events
    UNION SELECT computer_name, arrived_at FROM process_events
), cuts AS (
    SELECT computer_name, arrived_at FROM heard SEMI JOIN host_inventory USING (computer_name)
    UNION SELECT computer_name, (SELECT min(arrived_at) FROM heard) FROM host_inventory
    UNION SELECT computer_name, (SELECT max(arrived_at) FROM heard) FROM host_inventory
), pieces AS (
    SELECT computer_name, arrived_at AS silent_from,
        lead(arrived_at) OVER (PARTITION BY computer_name ORDER BY arrived_at) AS silent_until
    FROM cuts
)
SELECT *,
    NOT EXISTS (
        SELECT 1 FROM heard h WHERE h.computer_name = p.computer_name AND h.arrived_at > silent_from
    ) AS still_silent
FROM pieces p
WHERE silent_until > silent_from + INTERVAL 24 HOUR
