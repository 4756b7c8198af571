-- Ten most-played (song, artist) pairs per ISO week.
WITH c AS (
  SELECT CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start, song, artist, count(*) AS plays
  FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song, artist) AS rank FROM c)
SELECT week_start, CAST(rank AS INTEGER) AS rank, song, artist, CAST(plays AS BIGINT) AS plays FROM r WHERE rank <= 10
