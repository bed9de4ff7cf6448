-- Filtered issues numbered from 0, newest first release first.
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
    AND version >= '311988' AND version < '312085'),
fv AS (SELECT issue, min(version) AS first_version FROM t GROUP BY issue),
io AS (SELECT issue, first_version,
              (row_number() OVER (ORDER BY first_version DESC, issue) - 1)::INTEGER AS ordinal FROM fv),
vo AS (SELECT version, (row_number() OVER (ORDER BY version) - 1)::INTEGER AS ordinal
       FROM (SELECT DISTINCT version FROM t)),
c AS (SELECT t.issue, t.version, t.osid, io.ordinal AS x, vo.ordinal AS low, vo.ordinal + 1 AS high
      FROM t JOIN io ON t.issue = io.issue JOIN vo ON t.version = vo.version)
SELECT issue, first_version, ordinal FROM io
