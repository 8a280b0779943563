WITH sources AS (
    SELECT timezone('UTC', event_time)::DATE AS event_day, geo, src_ip, count(*) AS failures,
        count(DISTINCT computer_name) AS hosts
    FROM {{failures}}
    WHERE src_ip IS NOT NULL
    GROUP BY ALL
)
SELECT event_day, geo,
    row_number() OVER (PARTITION BY event_day, geo ORDER BY failures DESC, src_ip)::INTEGER AS place,
    src_ip, failures, hosts,
    failures / sum(failures) OVER (PARTITION BY event_day, geo) AS failure_share
FROM sources
QUALIFY place <= 10
