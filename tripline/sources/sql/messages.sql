-- Every topic record with its JSON object, if it is one, and the fields that most jobs read.
WITH decoded AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS value_type
    FROM topic_records
), objects AS (
    SELECT *, CASE WHEN value_type = 'OBJECT' THEN payload::JSON END AS body FROM decoded
)
SELECT *,
    body ->> 'EventCode' AS EventCode,
    body ->> 'timestamp' AS "timestamp",
    body ->> 'event_type' AS event_type,
    body ->> 'ComputerName' AS ComputerName,
    body ->> 'src_ip' AS src_ip,
    body ->> 'geo' AS geo,
    CASE WHEN json_type(body, '$.success') = 'BOOLEAN' THEN (body ->> 'success') = 'true' END
        AS success,
    CASE
        WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN TRY_CAST("timestamp" || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST("timestamp" AS TIMESTAMPTZ)
    END AS event_time
FROM objects
