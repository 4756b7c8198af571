-- Artist ids whose catalog rows disagree; NULL is a value of its own.
WITH c AS (
  SELECT artist_id,
         CASE WHEN artist_name IS NULL THEN 'N' ELSE 'V' || artist_name END AS nm,
         CASE WHEN artist_location IS NULL THEN 'N' ELSE 'V' || artist_location END AS loc,
         coalesce(CAST(artist_latitude AS VARCHAR), 'N') || '|' || coalesce(CAST(artist_longitude AS VARCHAR), 'N') AS xy
  FROM song_catalog),
a AS (SELECT artist_id, count(DISTINCT nm) AS names, count(DISTINCT loc) AS locations, count(DISTINCT xy) AS coords
      FROM c GROUP BY artist_id)
SELECT artist_id, CAST(names AS BIGINT) AS names, CAST(locations AS BIGINT) AS locations, CAST(coords AS BIGINT) AS coords
FROM a WHERE names > 1 OR locations > 1 OR coords > 1
