-- Distinct playing users per UTC day and level.
SELECT CAST(epoch_ms(ts) AS DATE) AS day, level, CAST(count(DISTINCT userId) AS BIGINT) AS users
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
GROUP BY 1, 2
