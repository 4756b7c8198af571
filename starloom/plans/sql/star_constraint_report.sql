-- Repeated and NULL keys per table of the scheduled play star.
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
     c AS (SELECT title, artist_name, CAST(round(duration) AS DECIMAL(18,0)) AS secs, song_id, artist_id FROM song_catalog),
     f AS (SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(epoch_ms(p.ts - p.ts % 1000), '%Y-%m-%d %H:%M:%S')) AS k,
                  epoch_ms(p.ts - p.ts % 1000) AS start_time
           FROM p LEFT JOIN c ON p.song = c.title AND p.artist = c.artist_name
                              AND CAST(round(p.length) AS DECIMAL(18,0)) = c.secs),
     u AS (SELECT DISTINCT TRY_CAST(nullif(userId, '') AS BIGINT) AS k, firstName, lastName, gender, level FROM p),
     s AS (SELECT DISTINCT song_id AS k, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS d FROM song_catalog),
     a AS (SELECT DISTINCT artist_id AS k, artist_name, artist_location,
                  CAST(round(artist_latitude) AS DECIMAL(18,0)) AS la, CAST(round(artist_longitude) AS DECIMAL(18,0)) AS lo
           FROM song_catalog),
     keys AS (
       SELECT 'songplays' AS table_name, CAST(k AS VARCHAR) AS k FROM f
       UNION ALL SELECT 'users', CAST(k AS VARCHAR) FROM u
       UNION ALL SELECT 'songs', CAST(k AS VARCHAR) FROM s
       UNION ALL SELECT 'artists', CAST(k AS VARCHAR) FROM a
       UNION ALL SELECT 'time', CAST(start_time AS VARCHAR) FROM f),
     per AS (SELECT table_name, k, count(*) AS n FROM keys GROUP BY table_name, k),
     stats AS (SELECT table_name,
                      CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS dup,
                      CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS nul
               FROM per GROUP BY table_name)
SELECT table_name, 'duplicate_key' AS check_name, dup AS violations, dup = 0 AS passed FROM stats
UNION ALL
SELECT table_name, 'null_key', nul, nul = 0 FROM stats
