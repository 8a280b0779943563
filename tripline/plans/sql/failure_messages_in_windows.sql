-- Each recorded failure once for each of the four two-minute windows that hold it.
SELECT *,
    make_timestamptz((epoch_us(event_time) // 30000000 - unnest([0, 1, 2, 3])) * 30000000)
        AS start_time
FROM {{failed_login_messages}}
WHERE event_time IS NOT NULL
