SELECT record_id, ProcessCreator, coalesce(severity, 'low') AS severity, mitre_technique
FROM {{process_messages}}
LEFT JOIN {{standard_rules}} ON lower(ProcessCreator) = parent
