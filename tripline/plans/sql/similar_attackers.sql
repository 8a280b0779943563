WITH targets AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip) AS size
    FROM (SELECT DISTINCT src_ip, computer_name FROM login_events WHERE NOT success)
    WHERE src_ip IS NOT NULL AND computer_name IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.src_ip AS src_ip_a, b.src_ip AS src_ip_b, count(*) AS shared_hosts,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM targets a
JOIN targets b ON a.computer_name = b.computer_name AND a.src_ip < b.src_ip
GROUP BY a.src_ip, b.src_ip, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
