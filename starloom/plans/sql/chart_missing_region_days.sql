-- Region charts that never arrived.
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2018-10-01', DATE '2018-12-01', INTERVAL 1 DAY) t(d)),
r AS (SELECT DISTINCT region FROM chart_entries WHERE region IS NOT NULL)
SELECT days.date, r.region FROM days, r
WHERE NOT EXISTS (SELECT 1 FROM chart_entries c WHERE c.date = days.date AND c.region = r.region)
