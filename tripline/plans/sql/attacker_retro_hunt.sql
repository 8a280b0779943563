WITH attackers AS (
    SELECT src_ip, min(start_time) AS first_alert
    FROM {{brute_force_alerts}}
    WHERE src_ip IS NOT NULL
    GROUP BY src_ip
)
SELECT src_ip, first_alert, count(event_id) AS past_events,
    count(*) FILTER (success) AS past_successes,
    count(DISTINCT computer_name) FILTER (success) AS hosts_entered,
    min(event_time) AS first_seen
FROM attackers
LEFT JOIN {{logins}} USING (src_ip)
GROUP BY ALL
