-- Statistics of play lengths and catalog durations.
SELECT 'listen_log.length' AS source, CAST(count(length) AS BIGINT) AS n, avg(length) AS mean,
       stddev_samp(length) AS stddev, CAST(min(length) AS DOUBLE) AS min_value, CAST(max(length) AS DOUBLE) AS max_value
FROM listen_log WHERE length IS NOT NULL
UNION ALL
SELECT 'song_catalog.duration', CAST(count(duration) AS BIGINT), avg(duration), stddev_samp(duration),
       CAST(min(duration) AS DOUBLE), CAST(max(duration) AS DOUBLE)
FROM song_catalog WHERE duration IS NOT NULL
