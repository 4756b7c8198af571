WITH c AS (SELECT DISTINCT *, date_trunc('week', date)::DATE AS week_start FROM chart_entries
           WHERE streams IS NOT NULL AND region IS NOT NULL AND date IS NOT NULL),
weeks AS (SELECT region, week_start, count(DISTINCT date) AS days FROM c GROUP BY ALL),
daily AS (SELECT c.region, c.week_start, url, sum(streams)::DOUBLE / any_value(days) AS daily_streams
          FROM c JOIN weeks w ON c.region = w.region AND c.week_start = w.week_start GROUP BY ALL),
gains AS (SELECT d.region, d.week_start, d.url, d.daily_streams, d.daily_streams - coalesce(p.daily_streams, 0) AS gain
          FROM daily d JOIN weeks w ON w.region = d.region AND w.week_start = d.week_start - 7
          LEFT JOIN daily p ON p.region = d.region AND p.week_start = d.week_start - 7 AND p.url = d.url)
SELECT region, week_start, row_number() OVER (PARTITION BY region, week_start ORDER BY gain DESC, url)::INT AS rank,
       url, daily_streams, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 10
