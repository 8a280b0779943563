WITH octets AS (
    SELECT DISTINCT src_ip, TRY_CAST(string_split(src_ip, '.') AS BIGINT[]) AS o
    FROM login_events
    WHERE regexp_full_match(src_ip, '\d{1,3}(\.\d{1,3}){3}')
), winners AS (
    SELECT src_ip, range_id, country AS range_country
    FROM octets
    JOIN ip_ranges ON ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] BETWEEN first_ip AND last_ip
    WHERE list_max(o) <= 255
    QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY last_ip - first_ip, range_id) = 1
)
SELECT event_id, src_ip, geo, range_id, range_country,
    coalesce(geo, range_country) NOT IN {{allowed_countries}} AS violation
FROM {{logins}}
LEFT JOIN winners USING (src_ip)
WHERE src_ip IS NOT NULL
