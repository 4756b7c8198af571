-- Each user's earliest complete play decides all attributes.
SELECT user_id, first_name, last_name, gender, level
FROM (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT)
                            ORDER BY ts ASC NULLS LAST, sessionId ASC NULLS LAST, itemInSession ASC NULLS LAST,
                                     firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST,
                                     level ASC NULLS LAST) AS rn
  FROM listen_log
  WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
    AND firstName IS NOT NULL AND lastName IS NOT NULL AND level IS NOT NULL
) WHERE rn = 1
