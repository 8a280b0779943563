SELECT event_id, event_time, computer_name, process_creator, new_process_name, severity,
    mitre_technique
FROM {{processes}}
JOIN {{standard_rules}} USING (parent)
WHERE contains(path, child)
