WITH heard AS (
  SELECT DISTINCT sessionId, userId, song, artist FROM listen_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND userId <> ''),
counted AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
  FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND a.userId = b.userId
   AND (a.song, a.artist) <> (b.song, b.artist) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS rank FROM counted)
, lists AS (SELECT * FROM ranked WHERE rank <= 10),
known AS (SELECT DISTINCT userId AS user_id, song, artist FROM heard),
scored AS (
  SELECT k.user_id, l.other_song AS song, l.other_artist AS artist, count(*) AS score
  FROM known k JOIN lists l ON k.song = l.song AND k.artist = l.artist
  WHERE NOT EXISTS (FROM known h WHERE h.user_id = k.user_id AND h.song = l.other_song AND h.artist = l.other_artist)
  GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song, artist)::INT AS rank, song, artist, score
FROM scored QUALIFY rank <= 10
