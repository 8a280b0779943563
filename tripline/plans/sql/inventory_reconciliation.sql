WITH listed AS (
    SELECT translate(lower(computer_name), '- ', '') AS host_key, list_sort(list(DISTINCT computer_name)) AS names
    FROM host_inventory GROUP BY host_key
), heard AS (
    SELECT translate(lower(host), '- ', '') AS host_key, list_sort(list(DISTINCT host)) AS names,
        list(DISTINCT event_kind) AS logs, count(*) AS events,
        count(*) FILTER (host NOT IN (SELECT computer_name FROM host_inventory)) AS unmatched,
        min(arrived_at) AS first_heard, max(arrived_at) AS last_heard
    FROM {{archived_events}} GROUP BY host_key
)
SELECT host_key,
    CASE WHEN heard.names IS NULL THEN 'unheard' WHEN listed.names IS NULL THEN 'unlisted' ELSE 'known' END AS status,
    coalesce(listed.names, []) AS inventory_names,
    coalesce(heard.names, []) AS logged_names,
    [log FOR log IN ['account', 'install', 'login', 'privilege', 'process'] IF log NOT IN coalesce(logs, [])]
        AS missing_logs,
    coalesce(events, 0) AS events, coalesce(unmatched, 0) AS unmatched_events, first_heard, last_heard
FROM listed FULL JOIN heard USING (host_key)
WHERE host_key != ''
