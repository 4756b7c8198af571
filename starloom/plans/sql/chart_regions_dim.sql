-- Regions dimension: every charted region, ids by first chart date then name.
SELECT CAST(row_number() OVER (ORDER BY min(date), region) AS BIGINT) AS region_id, region AS region_name
FROM chart_entries WHERE region IS NOT NULL GROUP BY region
