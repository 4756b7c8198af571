-- First chart day of each track per region, best position that day.
WITH f AS (SELECT region, url, min(date) AS date FROM chart_entries WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT f.region, f.url, f.date, min(c.position) AS position
FROM f JOIN chart_entries c ON c.region = f.region AND c.url IS NOT DISTINCT FROM f.url AND c.date = f.date
GROUP BY 1, 2, 3
