-- Plays without an exact (title, artist) catalog match.
SELECT song, artist, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS users
FROM listen_log p
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY 1, 2
