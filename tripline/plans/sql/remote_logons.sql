-- Archived remote desktop logons with a host and a time.
SELECT * FROM {{logins}}
WHERE event_code = '4624' AND logon_type = '10'
    AND computer_name IS NOT NULL AND event_time IS NOT NULL
