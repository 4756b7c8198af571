WITH heard AS (
  SELECT DISTINCT sessionId, userId, song, artist FROM listen_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND userId <> ''),
counted AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
  FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND a.userId = b.userId
   AND (a.song, a.artist) <> (b.song, b.artist) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS rank FROM counted)
SELECT song, artist, rank::INT AS rank, other_song, other_artist, sessions FROM ranked WHERE rank <= 10
