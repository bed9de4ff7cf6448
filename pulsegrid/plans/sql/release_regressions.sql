WITH own AS (
    SELECT bizid, version, summary || '|' || ctype AS issue, sum(pv) AS n FROM crash_stats
    WHERE summary IS NOT NULL AND ctype IS NOT NULL AND pv IS NOT NULL AND uv IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT *, lag(version) OVER (PARTITION BY bizid ORDER BY version) AS previous_version
    FROM (SELECT bizid, version, sum(n) AS total FROM own GROUP BY ALL)),
shares AS (SELECT o.bizid, o.version, issue, CASE WHEN total = 0 THEN 0 ELSE n / total END AS share FROM own o JOIN totals USING (bizid, version)),
pairs AS (
    SELECT t.bizid, t.version, previous_version, issue FROM totals t JOIN own o
      ON o.bizid = t.bizid AND o.version IN (t.version, previous_version) WHERE previous_version IS NOT NULL GROUP BY ALL)
SELECT p.bizid, p.version, p.issue, p.previous_version, coalesce(a.share, 0)::DOUBLE AS share,
    coalesce(b.share, 0)::DOUBLE AS previous_share, (coalesce(a.share, 0) - coalesce(b.share, 0))::DOUBLE AS change
FROM pairs p LEFT JOIN shares a ON a.bizid = p.bizid AND a.version = p.version AND a.issue = p.issue
LEFT JOIN shares b ON b.bizid = p.bizid AND b.version = p.previous_version AND b.issue = p.issue
