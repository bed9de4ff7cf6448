WITH requests AS (SELECT DISTINCT request_id, uid, ts, product_id FROM page_requests WHERE uid IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY uid ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM requests),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM marked),
sessions AS (
    SELECT uid, session, product_id, min(ts) OVER w AS session_start, max(ts) OVER w AS session_end
    FROM numbered WINDOW w AS (PARTITION BY uid, session))
SELECT v.view_id, v.product_id, v.ts, count(*) AS sessions
FROM app_views v JOIN (SELECT DISTINCT * FROM sessions) s
  ON s.product_id = CAST(v.product_id AS VARCHAR) AND v.ts BETWEEN s.session_start AND s.session_end
GROUP BY ALL
