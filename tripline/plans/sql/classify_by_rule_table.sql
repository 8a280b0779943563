SELECT event_id, rule_no, coalesce(severity, 'low') AS severity, technique,
    count(rule_no) OVER (PARTITION BY event_id) AS matched_rules
FROM {{processes}}
LEFT JOIN process_rules ON parent = lower(parent_name)
    AND (child_contains IS NULL OR contains(path, lower(child_contains)))
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY rule_no DESC) = 1
