-- Distinct user rows from plays; '' user ids become NULL.
SELECT DISTINCT TRY_CAST(nullif(userId, '') AS BIGINT) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_log
WHERE page = 'NextSong'
