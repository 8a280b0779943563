WITH tried AS (
    SELECT rule_no, event_id, computer_name,
        child_contains IS NULL OR contains(path, lower(child_contains)) AS is_hit
    FROM process_rules
    LEFT JOIN {{processes}} ON parent = lower(parent_name)
)
SELECT t.rule_no, count(event_id) AS parent_hits,
    count(event_id) FILTER (is_hit) AS full_hits,
    count(DISTINCT computer_name) FILTER (is_hit) AS hosts,
    count(*) FILTER (winner.rule_no = t.rule_no) AS wins
FROM tried t
LEFT JOIN {{classify_by_rule_table}} winner USING (event_id)
GROUP BY t.rule_no
