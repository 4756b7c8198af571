-- Songs under insert-or-ignore: first row per song id, apostrophes removed from titles.
SELECT song_id, title, artist_id, year, duration
FROM (
  SELECT song_id, replace(title, '''', '') AS title, artist_id, year, duration,
         row_number() OVER (PARTITION BY song_id
                            ORDER BY replace(title, '''', '') ASC NULLS LAST, artist_id ASC NULLS LAST,
                                     year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
  FROM song_catalog
) WHERE rn = 1
