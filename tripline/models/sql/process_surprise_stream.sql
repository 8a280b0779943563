WITH past AS (
    SELECT parent, program FROM {{processes}} WHERE parent IS NOT NULL AND path IS NOT NULL
), live AS (
    SELECT record_id, lower(ProcessCreator) AS parent,
        string_split(lower(NewProcessName), '\')[-1] AS program
    FROM {{process_messages}}
    WHERE ProcessCreator IS NOT NULL AND NewProcessName IS NOT NULL
), counted AS (
    SELECT *,
        (SELECT count(*) FROM past p WHERE p.parent = l.parent AND p.program = l.program) AS pair_count,
        (SELECT count(*) FROM past p WHERE p.parent = l.parent) AS parent_count
    FROM live l
)
SELECT *,
    ln((parent_count + (SELECT count(DISTINCT program) FROM past) + 1) / (pair_count + 1)) AS surprise
FROM counted
