-- Chart runs of each track per region over distinct chart rows.
WITH d AS (SELECT DISTINCT * FROM chart_entries WHERE region IS NOT NULL)
SELECT region, url, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS BIGINT) AS chart_days, min(position) AS best_position,
       CAST(sum(CAST(streams AS BIGINT)) AS BIGINT) AS total_streams
FROM d GROUP BY region, url
