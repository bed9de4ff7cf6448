-- App sets by growing each frequent set by one later app at a time.
WITH RECURSIVE l AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), '~') AS a FROM install_lines),
i AS (SELECT DISTINCT a[1] AS uid, a[2] AS app FROM l WHERE len(a) >= 4 AND a[1] <> ''),
bound AS (SELECT greatest(10, (count(DISTINCT uid) + 99) // 100) AS least FROM i),
f AS (SELECT app, list(uid) AS uids FROM i GROUP BY app HAVING count(*) >= (SELECT least FROM bound)),
s AS (
  SELECT [app] AS apps, app AS latest, uids FROM f
  UNION ALL
  SELECT list_append(s.apps, f.app), f.app, list_intersect(s.uids, f.uids)
  FROM s JOIN f ON f.app > s.latest
  WHERE len(list_intersect(s.uids, f.uids)) >= (SELECT least FROM bound))
SELECT apps, len(uids)::BIGINT AS devices FROM s WHERE len(apps) > 1
