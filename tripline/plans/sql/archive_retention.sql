WITH archive AS {{archived_events}}, confirmed AS (
    SELECT * FROM archive JOIN (
        SELECT * FROM analyst_verdicts WHERE malicious IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_kind, event_id ORDER BY decided_at DESC, verdict_id DESC) = 1
    ) USING (event_kind, event_id)
    WHERE malicious
), judged AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' AS is_old,
        EXISTS (FROM confirmed c WHERE c.event_kind = e.event_kind AND c.event_id = e.event_id)
        OR EXISTS (
            FROM confirmed c WHERE c.host = e.host AND abs(epoch_us(c.event_time) - epoch_us(e.event_time)) <= 600000000
        ) AS is_evidence
    FROM archive e
)
SELECT event_kind, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, host AS computer_name,
    count(*) FILTER (is_old AND NOT is_evidence) AS expired,
    count(*) FILTER (is_old AND is_evidence) AS held,
    count(*) FILTER (NOT is_old) AS recent
FROM judged GROUP BY ALL
