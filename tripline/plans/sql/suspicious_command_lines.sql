SELECT event_id, event_time, computer_name,
    list_filter(
        ['-enc', 'lsass.exe', 'psexec', 'schtasks', 'wmic'],
        lambda mark: contains(lower(process_command_line), mark)
    ) AS indicators,
    severity IS NOT NULL AS rule_alert
FROM {{processes}}
LEFT JOIN {{standard_rules}} USING (parent)
WHERE len(indicators) > 0
