-- Distinct catalog rows with whole-second durations.
SELECT DISTINCT song_id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_catalog
