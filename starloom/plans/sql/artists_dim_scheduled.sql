-- Distinct artist rows with whole-degree coordinates.
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_catalog
