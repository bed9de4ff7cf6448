-- Distinct non-empty uids and install rows per app name.
WITH l AS (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
  FROM install_lines),
f AS (SELECT line_id, string_split(t, '~') AS a FROM l),
i AS (SELECT line_id, a[1] AS uid, a[2] AS app_name, a[3] AS app_pkg, a[4] AS version
      FROM f WHERE len(a) >= 4)
SELECT app_name, count(DISTINCT CASE WHEN uid <> '' THEN uid END)::BIGINT AS users,
       count(*)::BIGINT AS installs
FROM i GROUP BY app_name
