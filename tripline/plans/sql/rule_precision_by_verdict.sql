WITH labels AS (
    SELECT event_id, last(malicious ORDER BY decided_at, verdict_id) AS label
    FROM analyst_verdicts
    WHERE event_kind = 'process' AND malicious IS NOT NULL
    GROUP BY event_id
), labelled AS (
    SELECT * FROM {{processes}} LEFT JOIN labels USING (event_id)
), counts AS (
    SELECT r.parent AS parent_name, match_child, count(event_id) AS alerts,
        count(*) FILTER (label) AS true_alerts, count(*) FILTER (NOT label) AS false_alerts
    FROM (SELECT *, unnest([false, true]) AS match_child FROM {{standard_rules}}) r
    LEFT JOIN labelled p ON p.parent = r.parent AND (NOT match_child OR contains(path, child))
    GROUP BY ALL
)
SELECT *, true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / (SELECT nullif(count(*), 0) FROM labelled WHERE label) AS alert_recall
FROM counts
