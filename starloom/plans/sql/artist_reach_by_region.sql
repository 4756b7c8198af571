SELECT artist, trim(regexp_extract(location, ',([^,]*)$', 1)) AS region, count(DISTINCT userId) AS listeners
FROM listen_log
WHERE page = 'NextSong' AND artist <> '' AND userId <> '' AND trim(regexp_extract(location, ',([^,]*)$', 1)) <> ''
GROUP BY ALL
