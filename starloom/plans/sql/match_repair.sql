WITH heard AS (
  SELECT song, artist, length, count(*) AS plays FROM listen_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL),
found AS (
  SELECT h.*, c.song_id, c.artist_id, c.duration, row_number() OVER (
    PARTITION BY h.song, h.artist, h.length
    ORDER BY abs(h.length - c.duration), c.song_id, c.artist_id, c.duration) AS n
  FROM heard h LEFT JOIN song_catalog c
    ON lower(trim(replace(h.song, '''', ''))) = lower(trim(replace(c.title, '''', '')))
   AND lower(trim(replace(h.artist, '''', ''))) = lower(trim(replace(c.artist_name, '''', ''))))
SELECT song, artist, length, plays, song_id, artist_id, length - duration AS length_gap FROM found WHERE n = 1
