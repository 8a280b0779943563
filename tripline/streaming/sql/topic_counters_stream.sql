WITH counters AS (
    SELECT topic, make_timestamptz(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour_start,
        count(*) AS total,
        sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
        count(*) FILTER (suspicious) AS suspicious
    FROM topic_records
    JOIN {{flag_suspicious_records}} USING (record_id, topic)
    GROUP BY ALL
)
SELECT *, round_even(100 * suspicious / total, 0)::INTEGER AS suspicion_rate FROM counters
