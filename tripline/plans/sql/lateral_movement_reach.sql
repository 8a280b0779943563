-- No best path visits a host twice, so each step keeps the earliest time per host and hop count.
WITH RECURSIVE logons AS MATERIALIZED {{remote_logons}}, paths AS (
    SELECT computer_name, event_time, 0 AS hops FROM logons WHERE geo NOT IN {{allowed_countries}}
    UNION
    SELECT l.computer_name, min(l.event_time), hops + 1
    FROM paths p
    JOIN host_inventory h ON h.computer_name = p.computer_name
    JOIN logons l ON l.src_ip = h.ip_address AND l.event_time > p.event_time
    GROUP BY l.computer_name, hops
)
SELECT computer_name, min(event_time) AS reached_at, min(hops) AS fewest_hops
FROM paths
GROUP BY computer_name
