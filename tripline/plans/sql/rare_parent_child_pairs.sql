WITH launches AS (
    SELECT *, count(DISTINCT computer_name) OVER (PARTITION BY parent) AS parent_hosts
    FROM {{processes}}
    WHERE computer_name IS NOT NULL AND parent IS NOT NULL AND path IS NOT NULL
)
SELECT parent, program, count(DISTINCT computer_name) AS pair_hosts, parent_hosts,
    count(*) AS launches, min(event_time) AS first_seen
FROM launches
GROUP BY parent, program, parent_hosts
HAVING pair_hosts <= 2 AND parent_hosts >= 10
