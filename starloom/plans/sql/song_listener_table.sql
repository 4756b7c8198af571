-- Lookup table keyed (song; user, session, item): the latest row per key.
SELECT user_id, session_id, itemInSession, song_name, last_name, first_name FROM (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, itemInSession, song AS song_name,
         lastName AS last_name, firstName AS first_name,
         row_number() OVER (PARTITION BY song, TRY_CAST(userId AS BIGINT), sessionId, itemInSession
                            ORDER BY ts DESC NULLS LAST, artist DESC NULLS LAST, length DESC NULLS LAST,
                                     lastName DESC NULLS LAST, firstName DESC NULLS LAST) AS rn
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND song IS NOT NULL
                    AND userId IS NOT NULL AND userId <> '') WHERE rn = 1
