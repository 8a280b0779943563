WITH behind AS (
    SELECT event_id,
        max(us) OVER (
            ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - us AS behind_us
    FROM {{failures}}
), judged AS (
    SELECT *, coalesce(behind_us > delay_minutes * 60000000::BIGINT, false) AS is_late
    FROM (SELECT *, unnest([1, 5, 15, 60]) AS delay_minutes FROM behind)
), windows AS (
    SELECT delay_minutes, count(*) AS failures, count(*) FILTER (NOT is_late) AS punctual
    FROM judged JOIN {{failures_in_windows}} USING (event_id)
    GROUP BY delay_minutes, src_ip, start_time
)
SELECT d.delay_minutes,
    (SELECT count(*) FROM judged j WHERE j.delay_minutes = d.delay_minutes AND is_late)
        AS late_failures,
    count(*) FILTER (punctual >= 5) AS alerts_kept,
    count(*) FILTER (failures >= 5 AND punctual < 5) AS alerts_lost
FROM (SELECT unnest([1, 5, 15, 60]) AS delay_minutes) d
LEFT JOIN windows w ON w.delay_minutes = d.delay_minutes
GROUP BY d.delay_minutes
