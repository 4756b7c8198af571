-- Distinct user rows from every page event.
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log
WHERE userId IS NOT NULL AND userId <> ''
