-- Per ISO week and level: playing users, users playing again the next week, and the share.
WITH uw AS (
  SELECT DISTINCT userId, level, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start
  FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''),
a AS (SELECT DISTINCT userId, week_start FROM uw),
w AS (SELECT DISTINCT week_start FROM a),
c AS (SELECT uw.week_start, uw.level, count(*) AS users,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a WHERE a.userId = uw.userId
                                            AND a.week_start = uw.week_start + INTERVAL 7 DAY)) AS retained
      FROM uw GROUP BY uw.week_start, uw.level)
SELECT c.week_start, c.level, CAST(c.users AS BIGINT) AS users, CAST(c.retained AS BIGINT) AS retained,
       CASE WHEN EXISTS (SELECT 1 FROM w WHERE w.week_start = c.week_start + INTERVAL 7 DAY)
            THEN c.retained / c.users END AS retention
FROM c
