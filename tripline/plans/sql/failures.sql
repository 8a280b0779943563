-- Each archived failed login that has a time, once.
SELECT *, epoch_us(event_time) AS us FROM {{logins}} WHERE NOT success AND event_time IS NOT NULL
