WITH settings AS (
    SELECT window_minutes, unnest([3, 5, 10]) AS threshold
    FROM (SELECT unnest([1, 2, 10]) AS window_minutes)
), placed AS (
    SELECT event_id, src_ip, window_minutes,
        us // 30000000 - unnest(range(2 * window_minutes)) AS window_no
    FROM (SELECT *, unnest([1, 2, 10]) AS window_minutes FROM {{failures}})
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip, window_minutes, window_no) AS failures FROM placed
)
SELECT s.window_minutes, threshold,
    count(DISTINCT (src_ip, window_no)) FILTER (failures > 0) AS alerts,
    count(DISTINCT [src_ip]) FILTER (failures > 0) AS sources,
    count(DISTINCT event_id) AS failures_covered
FROM settings s
LEFT JOIN counted c ON c.window_minutes = s.window_minutes AND failures >= threshold
GROUP BY ALL
