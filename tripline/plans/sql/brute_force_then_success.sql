SELECT s.event_id, s.src_ip, s.computer_name, s.event_time, count(*) AS failures,
    min(f.event_time) AS first_failure,
    count(*) FILTER (f.computer_name = s.computer_name) AS same_host_failures
FROM {{logins}} s
JOIN {{failures}} f ON f.src_ip = s.src_ip
    AND f.event_time >= s.event_time - INTERVAL 600 SECOND AND f.event_time < s.event_time
WHERE s.success
GROUP BY ALL
HAVING count(*) >= 5
