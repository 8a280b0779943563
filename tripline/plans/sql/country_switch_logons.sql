SELECT event_id, computer_name, event_time, country,
    lag(event_id) OVER in_time AS previous_event_id,
    lag(event_time) OVER in_time AS previous_time,
    lag(country) OVER in_time AS previous_country
FROM (SELECT *, lower(trim(geo, ' ')) AS country FROM {{logins}})
WHERE success AND computer_name IS NOT NULL AND event_time IS NOT NULL AND country != ''
WINDOW in_time AS (PARTITION BY computer_name ORDER BY event_time, event_id)
QUALIFY country != previous_country AND event_time <= previous_time + INTERVAL 3600 SECOND
