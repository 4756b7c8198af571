-- Share of each region's daily chart streams taken by tracks charting in every region that day.
WITH d AS (SELECT DISTINCT * FROM chart_entries WHERE region IS NOT NULL AND streams IS NOT NULL),
dr AS (SELECT date, count(DISTINCT region) AS n FROM d GROUP BY date),
g AS (SELECT d.date, d.url FROM d GROUP BY d.date, d.url
      HAVING count(DISTINCT d.region) = (SELECT n FROM dr WHERE dr.date = d.date)),
t AS (SELECT d.date, d.region, CAST(d.streams AS BIGINT) AS s,
             EXISTS (SELECT 1 FROM g WHERE g.date = d.date AND g.url IS NOT DISTINCT FROM d.url) AS is_global
      FROM d)
SELECT date, region, CAST(sum(s) AS BIGINT) AS total_streams,
       CAST(coalesce(sum(CASE WHEN is_global THEN s END), 0) AS BIGINT) AS hit_streams,
       CASE WHEN sum(s) <> 0 THEN coalesce(sum(CASE WHEN is_global THEN s END), 0) / sum(s) END AS hit_share
FROM t GROUP BY date, region
