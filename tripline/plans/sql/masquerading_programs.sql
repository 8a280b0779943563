WITH launches AS (
    SELECT event_id, computer_name, program, left(path, -length(program) - 1) AS folder
    FROM {{processes}}
    WHERE contains(path, '\')
), usual AS (
    SELECT program, folder AS usual_folder, count(*) AS usual_launches
    FROM launches
    GROUP BY program, folder
    QUALIFY row_number() OVER (PARTITION BY program ORDER BY count(*) DESC, folder) = 1
)
SELECT *
FROM launches
JOIN usual USING (program)
WHERE list_contains(string_split(folder, '\'), 'temp')
    AND NOT list_contains(string_split(usual_folder, '\'), 'temp')
