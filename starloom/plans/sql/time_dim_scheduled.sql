-- One time row per scheduled fact row; month and weekday as text.
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
     c AS (SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS secs FROM song_catalog),
     f AS (SELECT epoch_ms(p.ts - p.ts % 1000) AS start_time
           FROM p LEFT JOIN c
             ON p.song = c.title AND p.artist = c.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = c.secs)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM f
