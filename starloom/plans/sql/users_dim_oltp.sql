-- One row per user: names from the first play, level from the last.
WITH p AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level,
         row_number() OVER w AS first_rn,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT)
                            ORDER BY ts DESC NULLS FIRST, sessionId DESC NULLS FIRST, itemInSession DESC NULLS FIRST,
                                     firstName DESC NULLS FIRST, lastName DESC NULLS FIRST, gender DESC NULLS FIRST,
                                     level DESC NULLS FIRST) AS last_rn
  FROM listen_log
  WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
  WINDOW w AS (PARTITION BY TRY_CAST(userId AS BIGINT)
               ORDER BY ts ASC NULLS LAST, sessionId ASC NULLS LAST, itemInSession ASC NULLS LAST,
                        firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST,
                        level ASC NULLS LAST)
)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM (SELECT * FROM p WHERE first_rn = 1) f JOIN (SELECT * FROM p WHERE last_rn = 1) l USING (user_id)
