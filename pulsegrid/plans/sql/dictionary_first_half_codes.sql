-- The first half of each key's entries, coded from 100.
WITH l AS (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
  FROM dict_lines),
s AS (SELECT line_id, t, regexp_replace(t, ',+$', '') AS st FROM l),
f AS (SELECT line_id, CASE WHEN st = '' AND t <> '' THEN []::VARCHAR[]
                           ELSE string_split(st, ',') END AS a FROM s),
e AS (SELECT line_id, a[1] AS key, a[2] AS value FROM f WHERE len(a) >= 2),
n AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY line_id) - 1 AS pos,
             count(*) OVER (PARTITION BY key) AS cnt FROM e)
SELECT key, CAST(100 + pos AS VARCHAR) AS code, value FROM n WHERE pos < cnt // 2
