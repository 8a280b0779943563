SELECT record_id, topic,
    CASE WHEN value_type = 'OBJECT' THEN 'object' WHEN value_type IS NULL THEN 'text' ELSE 'value' END
        AS payload_kind,
    CASE WHEN json_type(body, '$.severity') = 'VARCHAR' THEN body ->> 'severity' END AS severity,
    topic IN ('proc_login', 'geo_login', 'proc_exec')
        OR coalesce(severity IN ('high', 'critical'), false) AS suspicious
FROM {{messages}}
