-- Dictionary lines with at least two ',' fields (trailing empties dropped).
WITH l AS (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
  FROM dict_lines),
s AS (SELECT line_id, t, regexp_replace(t, ',+$', '') AS st FROM l),
f AS (SELECT line_id, CASE WHEN st = '' AND t <> '' THEN []::VARCHAR[]
                           ELSE string_split(st, ',') END AS a FROM s),
e AS (SELECT line_id, a[1] AS key, a[2] AS value FROM f WHERE len(a) >= 2)
SELECT line_id, key, value FROM e
