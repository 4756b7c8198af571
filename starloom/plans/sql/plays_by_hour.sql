-- Plays per UTC hour of day.
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS plays
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
