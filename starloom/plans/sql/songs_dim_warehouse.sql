-- Songs with id, title and artist id; first row per song id, text unchanged.
SELECT song_id, title, artist_id, year, duration
FROM (
  SELECT song_id, title, artist_id, year, duration,
         row_number() OVER (PARTITION BY song_id
                            ORDER BY title ASC NULLS LAST, artist_id ASC NULLS LAST,
                                     year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
  FROM song_catalog
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
) WHERE rn = 1
