SELECT grouping(alert_day, alert_type, severity)::INTEGER AS rollup_level,
    alert_day, alert_type, severity,
    count(*) AS alerts, count(DISTINCT computer_name) AS hosts, count(DISTINCT src_ip) AS sources
FROM (SELECT *, timezone('UTC', alert_time)::DATE AS alert_day FROM {{alert_backfill}})
GROUP BY CUBE (alert_day, alert_type, severity)
HAVING count(*) > 0
