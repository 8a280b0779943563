SELECT topic,
    row_number() OVER (
        PARTITION BY topic ORDER BY arrived_at DESC, partition_no DESC, offset_no DESC
    )::INTEGER AS entry_no,
    record_id, arrived_at, payload
FROM topic_records
QUALIFY entry_no <= 100
