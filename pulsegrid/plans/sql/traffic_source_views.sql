-- PV and UV per UTC day, traffic source and category.
WITH r AS (SELECT DISTINCT request_id, ts, uid, referrer, product_id FROM page_requests),
v AS (
  SELECT r.ts, r.referrer,
         coalesce(r.uid, 'anon-' || md5(CAST(r.request_id AS VARCHAR))) AS visitor, p.category
  FROM r JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR)),
s AS (
  SELECT ts, visitor, category,
         CASE WHEN referrer IS NULL OR referrer = '' THEN 'direct'
              WHEN starts_with(referrer, '/') THEN 'internal'
              WHEN regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@]+)', 1) <> ''
                THEN lower(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@]+)', 1))
              ELSE 'other' END AS source
  FROM v)
SELECT CAST(timezone('UTC', ts) AS DATE) AS view_date, source, category,
       count(*)::BIGINT AS pv, count(DISTINCT visitor)::BIGINT AS uv
FROM s GROUP BY 1, 2, 3
