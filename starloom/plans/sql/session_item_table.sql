-- Lookup table keyed (session; item): the latest row per key.
SELECT session_id, item_in_session, artist_name, song_title, song_length FROM (
  SELECT sessionId AS session_id, itemInSession AS item_in_session, artist AS artist_name, song AS song_title,
         length AS song_length,
         row_number() OVER (PARTITION BY sessionId, itemInSession
                            ORDER BY ts DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
                                     length DESC NULLS LAST, userId DESC NULLS LAST) AS rn
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '') WHERE rn = 1
