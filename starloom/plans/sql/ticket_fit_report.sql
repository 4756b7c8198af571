-- Violations per check over the raw ticket lines.
WITH s AS (SELECT string_split(line, ';') AS f FROM ticket_lines),
n AS (SELECT f FROM s WHERE len(f) = 9),
lv AS (SELECT f, TRY_CAST(f[4] AS DOUBLE) AS lvl FROM n)
SELECT '(fields)' AS column_name, CAST((SELECT count(*) FROM s WHERE len(f) <> 9) AS BIGINT) AS violations
UNION ALL SELECT 'seat_level', CAST(count(*) AS BIGINT) FROM lv
  WHERE NOT (lvl IS NOT NULL AND lvl = floor(lvl) AND lvl BETWEEN -9 AND 9)
UNION ALL SELECT 'seat_section', CAST(count(*) AS BIGINT) FROM n WHERE strlen(f[5]) > 15
UNION ALL SELECT 'seat_row', CAST(count(*) AS BIGINT) FROM n WHERE strlen(f[6]) > 10
UNION ALL SELECT 'seat', CAST(count(*) AS BIGINT) FROM n WHERE strlen(f[7]) > 10
UNION ALL SELECT 'ticket_price', CAST(count(*) AS BIGINT) FROM n
  WHERE NOT regexp_full_match(f[9], '[+-]?([0-9]{1,6}(\.[0-9]{1,2})?|\.[0-9]{1,2})')
