-- Per (song, artist): distinct plays, those followed within 30 seconds by the next play of the session.
WITH d AS (
  SELECT DISTINCT sessionId, userId, ts, itemInSession, song, artist, length
  FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL),
p AS (
  SELECT song, artist,
         lead(ts) OVER (PARTITION BY sessionId, userId
                        ORDER BY ts, itemInSession, song, artist, length ASC NULLS LAST) - ts AS gap
  FROM d)
SELECT song, artist, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE gap < 30000) AS BIGINT) AS skipped,
       count(*) FILTER (WHERE gap < 30000) / count(*) AS skip_rate
FROM p GROUP BY song, artist
