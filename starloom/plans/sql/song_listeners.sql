-- Listeners of the most-played title (smallest title on ties), once per play.
WITH t AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, itemInSession, song AS song_name,
         lastName AS last_name, firstName AS first_name,
         row_number() OVER (PARTITION BY song, TRY_CAST(userId AS BIGINT), sessionId, itemInSession
                            ORDER BY ts DESC NULLS LAST, artist DESC NULLS LAST, length DESC NULLS LAST,
                                     lastName DESC NULLS LAST, firstName DESC NULLS LAST) AS rn
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND song IS NOT NULL
                    AND userId IS NOT NULL AND userId <> ''),
s AS (SELECT song_name FROM t WHERE rn = 1 GROUP BY song_name ORDER BY count(*) DESC, song_name LIMIT 1)
SELECT user_id, session_id, itemInSession, first_name, last_name
FROM t JOIN s USING (song_name) WHERE rn = 1 ORDER BY user_id, session_id, itemInSession
