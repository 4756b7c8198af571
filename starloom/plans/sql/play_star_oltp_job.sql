-- Insert-or-ignore songplays: every play, ids by stripped title, artist and exact length.
WITH s AS (
  SELECT song_id, title, artist_id, duration FROM (
    SELECT song_id, replace(title, '''', '') AS title, artist_id, year, duration,
           row_number() OVER (PARTITION BY song_id ORDER BY replace(title, '''', '') ASC NULLS LAST,
                              artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
    FROM song_catalog) WHERE rn = 1
),
a AS (
  SELECT artist_id, name FROM (
    SELECT artist_id, replace(artist_name, '''', '') AS name,
           row_number() OVER (PARTITION BY artist_id ORDER BY replace(artist_name, '''', '') ASC NULLS LAST,
                              artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST,
                              artist_longitude ASC NULLS LAST) AS rn
    FROM song_catalog) WHERE rn = 1
),
lk AS (
  SELECT title, name, duration, min(song_id) AS song_id FROM s JOIN a USING (artist_id)
  GROUP BY title, name, duration
),
lk2 AS (
  SELECT lk.title, lk.name, lk.duration, lk.song_id, min(s.artist_id) AS artist_id
  FROM lk JOIN s ON s.song_id = lk.song_id GROUP BY lk.title, lk.name, lk.duration, lk.song_id
),
f AS (
  SELECT epoch_ms(p.ts) AS start_time, TRY_CAST(nullif(p.userId, '') AS BIGINT) AS user_id, p.level,
         lk2.song_id, lk2.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
         p.itemInSession
  FROM listen_log p LEFT JOIN lk2
    ON replace(p.song, '''', '') = lk2.title AND replace(p.artist, '''', '') = lk2.name AND p.length = lk2.duration
  WHERE p.page = 'NextSong'
)
SELECT CAST(row_number() OVER (ORDER BY start_time ASC NULLS LAST, session_id ASC NULLS LAST,
                                itemInSession ASC NULLS LAST, user_id ASC NULLS LAST, level ASC NULLS LAST,
                                song_id ASC NULLS LAST, artist_id ASC NULLS LAST, location ASC NULLS LAST,
                                user_agent ASC NULLS LAST) AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM f
