-- Each archived process start once, with the lower-cased names of its parent, path and program.
SELECT DISTINCT *,
    lower(process_creator) AS parent,
    lower(new_process_name) AS path,
    string_split(lower(new_process_name), '\')[-1] AS program
FROM process_events
