-- Views and distinct visitors per UTC hour and product.
WITH r AS (SELECT DISTINCT request_id, ts, uid, product_id FROM page_requests),
v AS (
  SELECT r.request_id, r.ts, r.uid,
         coalesce(r.uid, 'anon-' || md5(CAST(r.request_id AS VARCHAR))) AS visitor,
         p.product_id, p.category, p.title
  FROM r JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR))
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, product_id,
       count(*)::BIGINT AS views, count(DISTINCT visitor)::BIGINT AS visitors
FROM v GROUP BY 1, 2
