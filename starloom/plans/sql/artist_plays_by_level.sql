-- Warehouse-style plays per artist and level.
WITH d AS (
  SELECT DISTINCT epoch_ms(p.ts - p.ts % 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
         c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM listen_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND p.sessionId IS NOT NULL AND p.song IS NOT NULL
    AND p.userId IS NOT NULL AND p.userId <> '' AND c.song_id IS NOT NULL AND c.artist_id IS NOT NULL
),
a AS (
  SELECT artist_id, name FROM (
    SELECT artist_id, artist_name AS name,
           row_number() OVER (PARTITION BY artist_id
                              ORDER BY artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
                                       artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL) WHERE rn = 1
)
SELECT d.artist_id, a.name, d.level, CAST(count(*) AS BIGINT) AS plays
FROM d JOIN a ON d.artist_id = a.artist_id
GROUP BY d.artist_id, a.name, d.level
