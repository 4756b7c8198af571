-- Rows against distinct rows per UTC day.
WITH g AS (
  SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS n
  FROM listen_log
  GROUP BY CAST(epoch_ms(ts) AS DATE), artist, auth, firstName, gender, itemInSession, lastName, length, level,
           location, method, page, registration, sessionId, song, status, ts, userAgent, userId)
SELECT day, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM g GROUP BY day
