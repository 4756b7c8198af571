-- Artists dimension: every charted artist name, ids by first chart date then name.
SELECT CAST(row_number() OVER (ORDER BY min(date), artist) AS BIGINT) AS artist_id, artist AS artist_name
FROM chart_entries WHERE artist IS NOT NULL GROUP BY artist
