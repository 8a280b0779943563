-- Each archived privilege event once.
SELECT DISTINCT * FROM privilege_events
