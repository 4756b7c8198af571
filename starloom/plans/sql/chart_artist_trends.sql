-- Ten most-streamed artists per region and month.
WITH d AS (SELECT DISTINCT * FROM chart_entries WHERE streams IS NOT NULL AND region IS NOT NULL AND artist IS NOT NULL),
t AS (SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, artist, sum(CAST(streams AS BIGINT)) AS total
      FROM d GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY region, month ORDER BY total DESC, artist) AS rank FROM t)
SELECT region, month, CAST(rank AS INTEGER) AS rank, artist, CAST(total AS BIGINT) AS total_streams FROM r WHERE rank <= 10
