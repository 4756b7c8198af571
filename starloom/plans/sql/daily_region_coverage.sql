-- Distinct regions per chart day against the required 53.
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2018-10-01', DATE '2018-12-01', INTERVAL 1 DAY) t(d)),
n AS (SELECT date, count(DISTINCT region) AS regions FROM chart_entries WHERE region IS NOT NULL GROUP BY date)
SELECT days.date, CAST(coalesce(n.regions, 0) AS BIGINT) AS regions, coalesce(n.regions, 0) >= 53 AS passed
FROM days LEFT JOIN n USING (date)
