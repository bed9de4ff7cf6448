-- Product 07 rows agreeing with osid 01, as stored in bizid=07/osid=01.
WITH l AS (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
  FROM opcode_lines),
s AS (SELECT line_id, t, regexp_replace(t, '\t+$', '') AS st FROM l),
f AS (SELECT line_id, CASE WHEN st = '' AND t <> '' THEN []::VARCHAR[]
                           ELSE string_split(st, chr(9)) END AS a FROM s),
o AS (SELECT line_id, a[1] AS bizid, a[2] AS osid, a[3] AS version, a[4] AS business, a[5] AS uid
      FROM f WHERE len(a) >= 5)
SELECT bizid, osid, version, business, uid FROM o WHERE bizid = '07' AND osid = '01'
