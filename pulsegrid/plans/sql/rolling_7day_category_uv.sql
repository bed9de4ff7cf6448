-- Trailing seven-day PV and UV per category, on days with views.
WITH r AS (SELECT DISTINCT request_id, ts, uid, product_id FROM page_requests),
v AS (
  SELECT r.request_id, r.ts, r.uid,
         coalesce(r.uid, 'anon-' || md5(CAST(r.request_id AS VARCHAR))) AS visitor,
         p.product_id, p.category, p.title
  FROM r JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR)),
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, category, visitor FROM v WHERE category IS NOT NULL),
days AS (SELECT DISTINCT day, category FROM d)
SELECT days.day AS view_date, days.category, count(*)::BIGINT AS pv_7d,
       count(DISTINCT d.visitor)::BIGINT AS uv_7d
FROM days JOIN d ON d.category = days.category AND d.day BETWEEN days.day - 6 AND days.day
GROUP BY 1, 2
