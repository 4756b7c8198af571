-- One row per distinct play instant in milliseconds; Monday is 0.
SELECT epoch_ms(ts) AS start_time,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
       CAST(week(epoch_ms(ts)) AS INTEGER) AS week, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(isodow(epoch_ms(ts)) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT ts FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
