WITH counted AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY src_ip ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
        ) AS in_day
    FROM {{failures}}
    ANTI JOIN {{alerting_windows}} USING (src_ip)
    WHERE src_ip IS NOT NULL
)
SELECT src_ip, min(event_time) FILTER (in_day >= 20) AS first_reached, max(in_day) AS peak_count,
    count(*) AS failures
FROM counted
GROUP BY src_ip
HAVING peak_count >= 20
