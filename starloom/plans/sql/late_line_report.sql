-- Per daily file: accepted events whose UTC day is before the file's day.
WITH v AS (
  SELECT file, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
  FROM log_lines),
k AS (SELECT *, CASE WHEN obj IS NOT NULL THEN list_filter(json_keys(obj), lambda x: lower(x) = 'ts')[-1] END AS tskey FROM v),
t AS (SELECT *,
             CASE WHEN tskey IS NOT NULL THEN json_type(obj, '$."' || tskey || '"') END AS tstype,
             CASE WHEN tskey IS NOT NULL THEN json_extract_string(obj, '$."' || tskey || '"') END AS tstext
      FROM k),
a AS (SELECT file, CAST(tstext AS BIGINT) AS ts FROM t
      WHERE tstype IN ('UBIGINT', 'BIGINT') OR (tstype = 'VARCHAR' AND regexp_full_match(tstext, '[0-9]+'))),
d AS (SELECT file, CAST(regexp_extract(file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_day,
             CAST(epoch_ms(ts) AS DATE) AS day FROM a)
SELECT file, file_day, CAST(count(*) AS BIGINT) AS late_lines, CAST(file_day - min(day) AS INTEGER) AS max_days_late
FROM d WHERE day < file_day GROUP BY file, file_day
