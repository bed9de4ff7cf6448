-- The five issues with most pv per product release.
WITH k AS (
  SELECT *, summary || '|' || ctype AS issue FROM crash_stats
  WHERE summary IS NOT NULL AND ctype IS NOT NULL AND pv IS NOT NULL AND uv IS NOT NULL),
s AS (SELECT bizid, version, issue, sum(pv)::BIGINT AS pv, sum(uv)::BIGINT AS uv
      FROM k GROUP BY bizid, version, issue),
q AS (SELECT *, row_number() OVER (PARTITION BY bizid, version ORDER BY pv DESC, issue)::INTEGER AS place FROM s)
SELECT bizid, version, place, issue, pv, uv FROM q WHERE place <= 5
