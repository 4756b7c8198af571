-- Distinct calendar parts of play instants; Sunday is 1.
SELECT DISTINCT
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
       CAST(week(epoch_ms(ts)) AS INTEGER) AS week, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER) AS weekday
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL
