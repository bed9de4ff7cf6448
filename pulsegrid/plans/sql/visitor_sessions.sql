-- Sessions of cookie visitors split at gaps over 30 minutes (whole-visitor windows).
WITH r AS (SELECT DISTINCT request_id, uid, ts, product_id FROM page_requests WHERE uid IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY uid ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS brk FROM r),
s AS (SELECT *, sum(brk) OVER (PARTITION BY uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT uid, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS requests,
       count(DISTINCT product_id)::BIGINT AS products
FROM s GROUP BY uid, sid
