-- Log lines that cannot be staged, with the reason.
WITH v AS (
  SELECT file, line_no, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
  FROM log_lines),
k AS (SELECT *, CASE WHEN obj IS NOT NULL THEN list_filter(json_keys(obj), lambda x: lower(x) = 'ts')[-1] END AS tskey FROM v),
t AS (SELECT *,
             CASE WHEN tskey IS NOT NULL THEN json_type(obj, '$."' || tskey || '"') END AS tstype,
             CASE WHEN tskey IS NOT NULL THEN json_extract_string(obj, '$."' || tskey || '"') END AS tstext
      FROM k),
r AS (SELECT file, line_no, line,
             CASE WHEN obj IS NULL THEN 'bad_json'
                  WHEN tstype IN ('UBIGINT', 'BIGINT') THEN NULL
                  WHEN tstype = 'VARCHAR' AND regexp_full_match(tstext, '[0-9]+') THEN NULL
                  ELSE 'bad_ts' END AS reason
      FROM t)
SELECT file, line_no, line, reason FROM r WHERE reason IS NOT NULL
