-- Artists under insert-or-ignore: first row per artist id, apostrophes removed from names.
SELECT artist_id, name, location, latitude, longitude
FROM (
  SELECT artist_id, replace(artist_name, '''', '') AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude,
         row_number() OVER (PARTITION BY artist_id
                            ORDER BY replace(artist_name, '''', '') ASC NULLS LAST, artist_location ASC NULLS LAST,
                                     artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn
  FROM song_catalog
) WHERE rn = 1
