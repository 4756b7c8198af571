-- Scheduled-style songplays: left join on title, artist and whole-second length; MD5 key.
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
     c AS (SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS secs, song_id, artist_id FROM song_catalog)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(epoch_ms(p.ts - p.ts % 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms(p.ts - p.ts % 1000) AS start_time,
       TRY_CAST(nullif(p.userId, '') AS BIGINT) AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN c
  ON p.song = c.title AND p.artist = c.artist_name AND CAST(round(p.length) AS DECIMAL(18,0)) = c.secs
