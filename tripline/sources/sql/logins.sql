-- Each archived login event once.
SELECT DISTINCT * FROM login_events
