WITH c AS (SELECT DISTINCT * FROM chart_entries WHERE streams IS NOT NULL AND region IS NOT NULL),
t AS (SELECT region, url, sum(streams)::DOUBLE AS total FROM c GROUP BY ALL),
n AS (SELECT region, sqrt(sum(total * total)) AS length FROM t GROUP BY ALL)
SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_tracks,
       sum(a.total * b.total) / nullif(any_value(na.length) * any_value(nb.length), 0) AS similarity
FROM t a JOIN t b ON a.url = b.url AND a.region < b.region
JOIN n na ON na.region = a.region JOIN n nb ON nb.region = b.region
GROUP BY a.region, b.region
