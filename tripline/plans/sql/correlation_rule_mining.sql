WITH used AS (
    SELECT * FROM {{archived_events}} WHERE host IS NOT NULL AND event_time IS NOT NULL
), followed AS (
    SELECT DISTINCT a.event_kind, a.event_id, a.host, a.label AS first_label, b.label AS next_label
    FROM used a JOIN used b ON a.host = b.host AND (a.event_kind, a.event_id) != (b.event_kind, b.event_id)
        AND epoch_us(b.event_time) - epoch_us(a.event_time) BETWEEN 0 AND 600000000
)
SELECT first_label, next_label, first_events, count(*) AS followed_events, count(DISTINCT host) AS hosts,
    followed_events / first_events AS confidence, confidence / chance AS lift
FROM followed
JOIN (SELECT label AS first_label, count(*) AS first_events FROM used GROUP BY label) USING (first_label)
JOIN (SELECT next_label, count(*) / (SELECT count(*) FROM used) AS chance FROM followed GROUP BY 1) USING (next_label)
WHERE first_label != next_label
GROUP BY first_label, next_label, first_events, chance
HAVING followed_events >= 5
