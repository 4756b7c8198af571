-- Each user's subscription periods: runs of events at one level in event order.
WITH e AS (
  SELECT userId, ts, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS rn
  FROM listen_log
  WHERE userId IS NOT NULL AND userId <> '' AND level IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(level) OVER (PARTITION BY userId ORDER BY rn) IS DISTINCT FROM level
                     THEN 1 ELSE 0 END AS chg FROM e),
g AS (SELECT *, sum(chg) OVER (PARTITION BY userId ORDER BY rn ROWS UNBOUNDED PRECEDING) AS period FROM m)
SELECT userId AS user_id, CAST(period AS BIGINT) AS period, level, epoch_ms(min(ts)) AS started,
       epoch_ms(max(ts)) AS ended, CAST(count(*) AS BIGINT) AS events
FROM g GROUP BY userId, period, level
