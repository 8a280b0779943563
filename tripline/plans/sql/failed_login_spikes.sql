WITH hours AS (
    SELECT computer_name, us // 3600000000 AS hour_no, count(*) AS failures
    FROM {{failures}}
    WHERE computer_name IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT *, hour_no - unnest(generate_series(1, 168)) AS earlier FROM hours WHERE failures >= 5
)
SELECT b.computer_name, make_timestamptz(b.hour_no * 3600000000) AS hour_start, b.failures,
    avg(coalesce(h.failures, 0)) AS baseline_mean,
    stddev_pop(coalesce(h.failures, 0)) AS baseline_sd
FROM baselines b
LEFT JOIN hours h ON h.computer_name = b.computer_name AND h.hour_no = b.earlier
GROUP BY b.computer_name, b.hour_no, b.failures
HAVING b.failures > baseline_mean + 3 * baseline_sd
