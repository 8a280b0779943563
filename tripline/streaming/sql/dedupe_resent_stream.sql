SELECT record_id, topic, arrived_at, payload
FROM topic_records r
WHERE NOT EXISTS (
    SELECT 1
    FROM topic_records e
    WHERE e.topic = r.topic AND e.payload = r.payload
        AND (e.arrived_at, e.partition_no, e.offset_no) < (r.arrived_at, r.partition_no, r.offset_no)
        AND e.arrived_at >= r.arrived_at - INTERVAL 5 MINUTE
)
