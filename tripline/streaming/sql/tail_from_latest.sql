SELECT record_id, topic, partition_no, offset_no,
    CASE WHEN arrived_at < TIMESTAMPTZ '2026-04-03 00:00:00+00' THEN 1 ELSE 2 END AS run_no
FROM topic_records
WHERE topic IN ('login_logs', 'process_creation_logs')
    AND arrived_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
