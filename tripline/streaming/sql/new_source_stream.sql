WITH entries AS (
    SELECT ComputerName AS computer_name, src_ip, record_id, arrived_at, geo
    FROM {{messages}}
    WHERE topic = 'login_logs' AND success AND ComputerName IS NOT NULL AND src_ip IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ComputerName, src_ip ORDER BY arrived_at, partition_no, offset_no
    )
)
SELECT computer_name, src_ip, record_id, arrived_at, geo, host_role
FROM entries
ANTI JOIN (SELECT computer_name, src_ip FROM login_events WHERE success) USING (computer_name, src_ip)
LEFT JOIN host_inventory USING (computer_name)
