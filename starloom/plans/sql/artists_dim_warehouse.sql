-- Artists with id and name; first row per artist id.
SELECT artist_id, name, location, latitude, longitude
FROM (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude,
         row_number() OVER (PARTITION BY artist_id
                            ORDER BY artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
                                     artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn
  FROM song_catalog
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
) WHERE rn = 1
