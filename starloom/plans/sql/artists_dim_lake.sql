-- Distinct artist rows with id and name; NaN coordinates become NULL.
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS latitude,
       CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS longitude
FROM song_catalog
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
