SELECT entry_no, record_id, payload, suspicious,
    count(*) OVER () AS total,
    count(*) FILTER (suspicious) OVER () AS suspicious_count,
    round_even(100 * suspicious_count / total, 0)::INTEGER AS suspicion_rate
FROM {{recent_records}}
JOIN {{flag_suspicious_records}} USING (record_id, topic)
WHERE topic = 'login_logs'
