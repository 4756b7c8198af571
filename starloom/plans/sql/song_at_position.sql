-- Song at the smallest (session, item) key of the session lookup table.
WITH t AS (
  SELECT sessionId AS session_id, itemInSession AS item_in_session, artist AS artist_name, song AS song_title,
         length AS song_length,
         row_number() OVER (PARTITION BY sessionId, itemInSession
                            ORDER BY ts DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
                                     length DESC NULLS LAST, userId DESC NULLS LAST) AS rn
  FROM listen_log WHERE artist IS NOT NULL AND artist <> ''),
k AS (SELECT session_id, item_in_session FROM t WHERE rn = 1 ORDER BY session_id, item_in_session LIMIT 1)
SELECT artist_name, song_title, song_length FROM t JOIN k USING (session_id, item_in_session) WHERE rn = 1
