-- Each archived failure once for each of the four two-minute windows that hold it.
SELECT *, make_timestamptz((us // 30000000 - unnest([0, 1, 2, 3])) * 30000000) AS start_time
FROM {{failures}}
