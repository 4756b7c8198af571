-- Chart fact over 2018-10-01..2018-11-30, passing days only, ids over the passing days.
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
p AS (SELECT date FROM chart_entries WHERE region IS NOT NULL AND date BETWEEN DATE '2018-10-01' AND DATE '2018-11-30'
      GROUP BY date HAVING count(DISTINCT region) >= 53),
c AS (SELECT * FROM chart_entries WHERE date IN (SELECT date FROM p)),
ce AS (SELECT c.*, e.album_name, e.album_type, e.track_url AS enriched_url FROM c LEFT JOIN e
         ON c.track_name = e.track_name AND c.artist = e.artist_name AND c.url = e.track_url),
tr AS (SELECT url, row_number() OVER (ORDER BY min(date), url) AS track_id FROM ce
       WHERE enriched_url IS NOT NULL GROUP BY url),
ar AS (SELECT artist, row_number() OVER (ORDER BY min(date), artist) AS artist_id FROM c
       WHERE artist IS NOT NULL GROUP BY artist),
al AS (SELECT album_name, album_type, row_number() OVER (ORDER BY min(date), album_name, album_type) AS album_id
       FROM ce WHERE album_name IS NOT NULL AND album_type IS NOT NULL GROUP BY 1, 2),
rg AS (SELECT region, row_number() OVER (ORDER BY min(date), region) AS region_id FROM c
       WHERE region IS NOT NULL GROUP BY region)
SELECT DISTINCT ce.date AS event_stamp_date, ce.position, CAST(tr.track_id AS BIGINT) AS track_id,
       CAST(ar.artist_id AS BIGINT) AS artist_id, CAST(al.album_id AS BIGINT) AS album_id,
       CAST(rg.region_id AS BIGINT) AS region_id, ce.streams AS stream_count
FROM ce LEFT JOIN tr ON ce.url = tr.url LEFT JOIN ar ON ce.artist = ar.artist
LEFT JOIN al ON ce.album_name = al.album_name AND ce.album_type = al.album_type
LEFT JOIN rg ON ce.region = rg.region
WHERE TRUE
