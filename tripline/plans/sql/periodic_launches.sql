WITH launches AS (
    SELECT DISTINCT computer_name, program, epoch_us(event_time) AS us
    FROM {{processes}}
    WHERE computer_name IS NOT NULL AND path IS NOT NULL AND event_time IS NOT NULL
), gaps AS (
    SELECT *, us - lag(us) OVER (PARTITION BY computer_name, program ORDER BY us) AS gap
    FROM launches
), medians AS (
    SELECT *, median(gap) OVER (PARTITION BY computer_name, program) AS middle FROM gaps
)
SELECT computer_name, program, count(*) AS launches, any_value(middle) / 1e6 AS median_gap,
    count(*) FILTER (10 * abs(gap - middle) <= middle) AS steady_gaps
FROM medians
GROUP BY computer_name, program
HAVING count(*) >= 10 AND 5 * steady_gaps >= 4 * count(gap)
