WITH events AS (
    SELECT computer_name, event_time, arrived_at FROM {{logins}}
    UNION ALL SELECT computer_name, event_time, arrived_at FROM {{processes}}
    UNION ALL SELECT computer_name, event_time, arrived_at FROM {{privileges}}
), leads AS (
    SELECT *, (epoch_us(event_time) - epoch_us(arrived_at)) / 1e6 AS lead_seconds,
        lead_seconds NOT BETWEEN -365 * 86400 AND 0 AS is_wrong
    FROM events
    WHERE computer_name IS NOT NULL AND event_time IS NOT NULL
)
SELECT computer_name,
    count(*) AS events,
    count(*) FILTER (is_wrong) / count(*) AS affected_share,
    count(*) FILTER (lead_seconds > 0) AS events_ahead,
    max(lead_seconds) FILTER (lead_seconds > 0) AS max_lead_seconds,
    count(*) FILTER (is_wrong AND lead_seconds < 0) AS events_reset,
    min(arrived_at) FILTER (is_wrong) AS first_seen,
    max(arrived_at) FILTER (is_wrong) AS last_seen
FROM leads
GROUP BY computer_name
HAVING bool_or(is_wrong)
