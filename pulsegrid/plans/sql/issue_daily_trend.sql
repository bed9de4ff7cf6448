-- Daily pv/uv per product and issue, with the number of releases.
WITH k AS (
  SELECT *, summary || '|' || ctype AS issue FROM crash_stats
  WHERE summary IS NOT NULL AND ctype IS NOT NULL AND pv IS NOT NULL AND uv IS NOT NULL)
SELECT stat_date, bizid, issue, sum(pv)::BIGINT AS pv, sum(uv)::BIGINT AS uv,
       count(DISTINCT version)::BIGINT AS releases
FROM k GROUP BY stat_date, bizid, issue
