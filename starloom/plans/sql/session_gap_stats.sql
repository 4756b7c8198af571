-- Seconds between consecutive distinct plays of a session, per level of the later play.
WITH d AS (
  SELECT DISTINCT sessionId, userId, ts, itemInSession, level, song, artist
  FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL),
g AS (
  SELECT level, (ts - lag(ts) OVER (PARTITION BY sessionId, userId
                                    ORDER BY ts, itemInSession, level ASC NULLS LAST, song ASC NULLS LAST,
                                             artist ASC NULLS LAST)) / 1000.0 AS gap
  FROM d)
SELECT level, CAST(count(*) AS BIGINT) AS gaps, avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds
FROM g WHERE gap IS NOT NULL GROUP BY level
