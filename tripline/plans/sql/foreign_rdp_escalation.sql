SELECT event_id, computer_name, src_ip, geo, event_time AS rdp_time,
    count(*) AS privilege_count,
    min(priv_time) AS first_priv_time,
    list_sort(list_distinct(list(privilege_name))) AS privilege_names,
    list_sort(list_distinct(flatten(list(coalesce(account_names, []))))) AS accounts
FROM {{escalation_pairs}}
WHERE geo NOT IN {{allowed_countries}}
GROUP BY event_id, computer_name, src_ip, geo, event_time
