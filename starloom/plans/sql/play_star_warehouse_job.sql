-- Warehouse-style songplays: distinct plays matched on title and artist, ids from 0.
WITH d AS (
  SELECT DISTINCT epoch_ms(p.ts - p.ts % 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
         c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM listen_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND p.sessionId IS NOT NULL AND p.song IS NOT NULL
    AND p.userId IS NOT NULL AND p.userId <> '' AND c.song_id IS NOT NULL AND c.artist_id IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY start_time ASC NULLS LAST, user_id ASC NULLS LAST, level ASC NULLS LAST,
                                song_id ASC NULLS LAST, artist_id ASC NULLS LAST, session_id ASC NULLS LAST,
                                location ASC NULLS LAST, user_agent ASC NULLS LAST) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM d
