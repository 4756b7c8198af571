-- Daily plays matched to the catalog under three match rules.
WITH p AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, song, artist, length
           FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT day, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalog c
             WHERE c.title = p.song AND c.artist_name = p.artist)) AS BIGINT) AS matched_exact,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalog c
             WHERE replace(c.title, '''', '') = replace(p.song, '''', '')
               AND replace(c.artist_name, '''', '') = replace(p.artist, '''', '')
               AND c.duration = p.length)) AS BIGINT) AS matched_stripped,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalog c
             WHERE c.title = p.song AND c.artist_name = p.artist
               AND CAST(round(c.duration) AS DECIMAL(18,0)) = CAST(round(p.length) AS DECIMAL(18,0)))) AS BIGINT)
         AS matched_whole_second
FROM p GROUP BY day
