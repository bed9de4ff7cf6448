-- Unbroken runs of releases per product and issue.
WITH k AS (
  SELECT bizid, summary || '|' || ctype AS issue, version, sum(pv)::BIGINT AS pv FROM crash_stats
  WHERE summary IS NOT NULL AND ctype IS NOT NULL AND pv IS NOT NULL AND uv IS NOT NULL
  GROUP BY ALL),
n AS (
  SELECT *, dense_rank() OVER (PARTITION BY bizid ORDER BY issue) - 1 AS x,
         dense_rank() OVER (PARTITION BY bizid ORDER BY version) - 1 AS v FROM k),
r AS (SELECT *, v - row_number() OVER (PARTITION BY bizid, issue ORDER BY v) AS run FROM n)
SELECT bizid, issue, x::INT AS x, min(v)::INT AS low, (max(v) + 1)::INT AS high,
       min(version) AS first_version, max(version) AS last_version, sum(pv)::BIGINT AS pv
FROM r GROUP BY bizid, issue, x, run
