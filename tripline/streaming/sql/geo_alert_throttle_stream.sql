WITH RECURSIVE violations AS MATERIALIZED (
    SELECT record_id, src_ip, geo, arrived_at,
        row_number() OVER (PARTITION BY src_ip ORDER BY arrived_at, partition_no, offset_no) AS place,
        1 + count(*) OVER (
            PARTITION BY src_ip ORDER BY epoch_us(arrived_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 599999999 FOLLOWING
        ) AS next_place
    FROM {{messages}}
    WHERE topic = 'login_logs' AND geo NOT IN {{allowed_countries}}
), published AS (
    SELECT *, 0::BIGINT AS suppressed_before FROM violations WHERE place = 1
    UNION ALL
    SELECT v.*, v.place - p.place - 1
    FROM published p
    JOIN violations v ON v.src_ip IS NOT DISTINCT FROM p.src_ip AND v.place = p.next_place
)
SELECT record_id, src_ip, geo, arrived_at, suppressed_before FROM published
