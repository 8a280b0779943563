SELECT topic, field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    count(*) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM {{messages}} m, json_each(m.body) field
GROUP BY ALL
