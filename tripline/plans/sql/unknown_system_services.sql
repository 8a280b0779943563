WITH installs AS (
    SELECT *, lower(body ->> 'ServiceName') AS service, body ->> 'AccountName' AS machine
    FROM {{messages}}
    WHERE topic = 'system_install_logs' AND (body ->> 'Security ID') = 'SYSTEM'
)
SELECT service, count(*) AS system_installs, count(DISTINCT machine) AS machines,
    min(arrived_at) AS first_arrival,
    first(machine ORDER BY arrived_at, partition_no, offset_no) AS first_machine
FROM installs
WHERE service IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM install_events WHERE lower(service_name) = service)
GROUP BY service
