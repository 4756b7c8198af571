-- Per cohort week of first play: free starters, those upgrading within 7 days, and the share.
WITH p AS (
  SELECT userId, ts, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS rn
  FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL),
f AS (SELECT userId, ts AS first_ts FROM p WHERE rn = 1 AND level = 'free'),
c AS (SELECT f.userId, f.first_ts, CAST(date_trunc('week', epoch_ms(f.first_ts)) AS DATE) AS week_start,
             EXISTS (SELECT 1 FROM listen_log u
                     WHERE u.userId = f.userId AND u.page = 'Submit Upgrade' AND u.ts IS NOT NULL
                       AND u.ts BETWEEN f.first_ts AND f.first_ts + 7 * 86400000) AS converted
      FROM f)
SELECT week_start, CAST(count(*) AS BIGINT) AS free_users,
       CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted,
       CASE WHEN max(first_ts) + 7 * 86400000 <= (SELECT max(ts) FROM listen_log)
            THEN count(*) FILTER (WHERE converted) / count(*) END AS conversion
FROM c GROUP BY week_start
