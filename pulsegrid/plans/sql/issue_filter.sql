-- The rollup of product voice, prefix com.example.voice, releases [311988, 312085).
WITH k AS (
  SELECT *, summary || '|' || ctype AS issue FROM crash_stats
  WHERE summary IS NOT NULL AND ctype IS NOT NULL AND pv IS NOT NULL AND uv IS NOT NULL),
r AS (
  SELECT bizid, osid, issue, version, sum(pv)::BIGINT AS pv, sum(uv)::BIGINT AS uv
  FROM k GROUP BY bizid, osid, issue, version),
t AS (
  SELECT bizid, osid, issue, version, pv, uv,
         CAST(pv AS VARCHAR) || '|' || CAST(uv AS VARCHAR) AS tip
  FROM r
  WHERE bizid = 'voice' AND starts_with(issue, 'com.example.voice')
    AND version >= '311988' AND version < '312085')
SELECT * FROM t
