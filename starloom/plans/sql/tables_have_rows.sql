-- Row counts of the six raw inputs.
SELECT 'song_catalog' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS passed FROM song_catalog
UNION ALL SELECT 'listen_log', CAST(count(*) AS BIGINT), count(*) > 0 FROM listen_log
UNION ALL SELECT 'log_lines', CAST(count(*) AS BIGINT), count(*) > 0 FROM log_lines
UNION ALL SELECT 'chart_entries', CAST(count(*) AS BIGINT), count(*) > 0 FROM chart_entries
UNION ALL SELECT 'search_responses', CAST(count(*) AS BIGINT), count(*) > 0 FROM search_responses
UNION ALL SELECT 'ticket_lines', CAST(count(*) AS BIGINT), count(*) > 0 FROM ticket_lines
