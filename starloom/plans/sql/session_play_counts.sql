-- Per (session, user) summary.
SELECT sessionId AS session_id, userId AS user_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended,
       sum(CASE WHEN page = 'NextSong' THEN length END) AS listened
FROM listen_log GROUP BY 1, 2
