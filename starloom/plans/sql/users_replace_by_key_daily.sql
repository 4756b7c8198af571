-- Scheduled users after daily replace-by-key loads: each user's rows of its last play day.
WITH b AS (
  SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day, TRY_CAST(nullif(userId, '') AS BIGINT) AS user_id,
         firstName AS first_name, lastName AS last_name, gender, level
  FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL),
l AS (SELECT user_id, max(day) AS day FROM b WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, first_name, last_name, gender, level FROM b JOIN l USING (user_id, day)
UNION ALL
SELECT user_id, first_name, last_name, gender, level FROM b WHERE user_id IS NULL
