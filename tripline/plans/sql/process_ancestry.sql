WITH RECURSIVE placed AS (
    SELECT * FROM {{processes}} WHERE computer_name IS NOT NULL AND event_time IS NOT NULL
), links AS MATERIALIZED (
    SELECT c.event_id, p.event_id AS parent_event_id, p.program AS parent_program
    FROM placed c
    LEFT JOIN placed p ON p.computer_name = c.computer_name AND p.program = c.parent
        AND p.event_time < c.event_time
    QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY p.event_time DESC, p.event_id DESC) = 1
), trees AS (
    SELECT event_id, parent_event_id, event_id AS root_event_id, 0 AS depth, false AS from_document
    FROM links
    WHERE parent_event_id IS NULL
    UNION ALL
    SELECT l.event_id, l.parent_event_id, root_event_id, depth + 1,
        from_document OR parent_program IN ('winword.exe', 'excel.exe')
    FROM links l
    JOIN trees t ON t.event_id = l.parent_event_id
)
SELECT * FROM trees
