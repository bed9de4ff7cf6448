-- PV and exact UV per UTC day and category.
WITH r AS (SELECT DISTINCT request_id, ts, uid, product_id FROM page_requests),
v AS (
  SELECT r.request_id, r.ts, r.uid,
         coalesce(r.uid, 'anon-' || md5(CAST(r.request_id AS VARCHAR))) AS visitor,
         p.product_id, p.category, p.title
  FROM r JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR))
SELECT CAST(timezone('UTC', ts) AS DATE) AS view_date, category,
       count(*)::BIGINT AS pv, count(DISTINCT visitor)::BIGINT AS uv
FROM v GROUP BY 1, 2
