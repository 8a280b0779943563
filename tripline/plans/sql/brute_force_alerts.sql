SELECT src_ip, start_time, start_time + INTERVAL 2 MINUTE AS end_time, count(*) AS failed_count,
    'bruteforce_attempt' AS alert_type, 'critical' AS severity
FROM {{failure_messages_in_windows}}
GROUP BY src_ip, start_time
HAVING count(*) >= 5
