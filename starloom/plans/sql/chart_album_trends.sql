-- Ten most-streamed albums per region and month through track metadata.
WITH e AS (
  SELECT DISTINCT t.track_name, t.artist AS artist_name, t.url AS track_url,
         json_extract_string(ok.album, '$.name') AS album_name,
         json_extract_string(ok.album, '$.album_type') AS album_type,
         json_extract_string(ok.album, '$.release_date') AS album_release_date,
         CAST(json_extract_string(ok.hit, '$.popularity') AS INTEGER) AS popularity,
         CAST(json_extract_string(ok.hit, '$.duration_ms') AS INTEGER) AS duration,
         CAST(json_extract_string(ok.hit, '$.explicit') AS BOOLEAN) AS explicit
  FROM (SELECT DISTINCT track_name, artist, url FROM chart_entries
        WHERE track_name IS NOT NULL AND artist IS NOT NULL) t
  JOIN (
    SELECT search_key, hit, album FROM (
      SELECT search_key, hit, json_extract(hit, '$.album') AS album FROM (
        SELECT search_key, CASE WHEN json_valid(body) THEN json_extract(body, '$.tracks.items[0]') END AS hit
        FROM (SELECT search_key, body,
                     row_number() OVER (PARTITION BY search_key ORDER BY fetched_at, body) AS rn
              FROM search_responses) WHERE rn = 1)
      WHERE hit IS NOT NULL AND json_type(hit) = 'OBJECT')
    WHERE json_type(album) = 'OBJECT'
      AND list_has_all(json_keys(hit), ['popularity', 'duration_ms', 'explicit', 'album'])
      AND list_has_all(json_keys(album), ['name', 'album_type', 'release_date'])
  ) ok ON ok.search_key = 'artist:' || t.artist || ' track:' || t.track_name
),
d AS (SELECT DISTINCT * FROM chart_entries WHERE streams IS NOT NULL AND region IS NOT NULL),
j AS (SELECT d.region, CAST(date_trunc('month', d.date) AS DATE) AS month, e.album_name, e.album_type,
             sum(CAST(d.streams AS BIGINT)) AS total
      FROM d JOIN e ON d.track_name = e.track_name AND d.artist = e.artist_name AND d.url = e.track_url
      WHERE e.album_name IS NOT NULL AND e.album_type IS NOT NULL GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY region, month ORDER BY total DESC, album_name, album_type) AS rank FROM j)
SELECT region, month, CAST(rank AS INTEGER) AS rank, album_name, album_type, CAST(total AS BIGINT) AS total_streams
FROM r WHERE rank <= 10
