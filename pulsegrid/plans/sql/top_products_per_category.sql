-- Ten most viewed products per non-null category.
WITH r AS (SELECT DISTINCT request_id, ts, uid, product_id FROM page_requests),
v AS (
  SELECT r.request_id, r.ts, r.uid,
         coalesce(r.uid, 'anon-' || md5(CAST(r.request_id AS VARCHAR))) AS visitor,
         p.product_id, p.category, p.title
  FROM r JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR)),
c AS (SELECT category, product_id, title, count(*)::BIGINT AS views FROM v
      WHERE category IS NOT NULL GROUP BY category, product_id, title),
q AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY views DESC, product_id)::INTEGER AS place FROM c)
SELECT category, place, product_id, title, views FROM q WHERE place <= 10
