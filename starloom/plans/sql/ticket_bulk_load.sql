-- Typed rows of fitting ticket lines.
WITH s AS (SELECT string_split(line, ';') AS f FROM ticket_lines),
c AS (
  SELECT f, TRY_CAST(f[4] AS DOUBLE) AS lvl FROM s WHERE len(f) = 9
)
SELECT TRY_CAST(f[1] AS DOUBLE) AS id, TRY_CAST(f[2] AS DOUBLE) AS sporting_event_id,
       TRY_CAST(f[3] AS DOUBLE) AS sport_location_id, CAST(lvl AS DECIMAL(1,0)) AS seat_level,
       f[5] AS seat_section, f[6] AS seat_row, f[7] AS seat,
       CASE WHEN f[8] <> '' THEN TRY_CAST(f[8] AS DOUBLE) END AS ticketholder_id,
       CAST(f[9] AS DECIMAL(8,2)) AS ticket_price
FROM c
WHERE f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> '' AND f[6] <> '' AND f[7] <> '' AND f[9] <> ''
  AND TRY_CAST(f[1] AS DOUBLE) IS NOT NULL AND TRY_CAST(f[2] AS DOUBLE) IS NOT NULL
  AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL AND (f[8] = '' OR TRY_CAST(f[8] AS DOUBLE) IS NOT NULL)
  AND lvl IS NOT NULL AND lvl = floor(lvl) AND lvl BETWEEN -9 AND 9
  AND strlen(f[5]) <= 15 AND strlen(f[6]) <= 10 AND strlen(f[7]) <= 10
  AND regexp_full_match(f[9], '[+-]?([0-9]{1,6}(\.[0-9]{1,2})?|\.[0-9]{1,2})')
