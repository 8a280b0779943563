SELECT topic, partition_no,
    lag(offset_no) OVER by_offset + 1 AS first_missing,
    offset_no - 1 AS last_missing,
    offset_no - lag(offset_no) OVER by_offset - 1 AS missing_count,
    lag(arrived_at) OVER by_offset AS arrived_before,
    arrived_at AS arrived_after
FROM topic_records
WINDOW by_offset AS (PARTITION BY topic, partition_no ORDER BY offset_no, arrived_at)
QUALIFY missing_count > 0
