SELECT DISTINCT event_id, arrived_at, account_name, object_name, operation_type,
    list_has_any(string_split(object_name, '\'), ['Run', 'RunOnce']) AS whole_key
FROM registry_events
WHERE contains(object_name, 'Run')
