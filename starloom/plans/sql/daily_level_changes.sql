-- Upgrade and downgrade submissions per UTC day.
SELECT CAST(epoch_ms(ts) AS DATE) AS day, page, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS users
FROM listen_log WHERE page IN ('Submit Upgrade', 'Submit Downgrade') AND ts IS NOT NULL
GROUP BY 1, 2
