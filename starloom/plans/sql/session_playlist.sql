-- Playlist of the smallest (user, session) pair of the user-session lookup table.
WITH t AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, firstName AS first_name,
         lastName AS last_name, itemInSession AS item_in_session, artist AS artist_name, song AS song_title,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT), sessionId, itemInSession
                            ORDER BY ts DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
                                     length DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND userId IS NOT NULL AND userId <> ''),
k AS (SELECT user_id, session_id FROM t WHERE rn = 1 ORDER BY user_id NULLS FIRST, session_id LIMIT 1)
SELECT item_in_session, artist_name, song_title, first_name, last_name
FROM t JOIN k USING (user_id, session_id) WHERE rn = 1 ORDER BY item_in_session
