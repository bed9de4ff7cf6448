-- Every request row whose product text equals a catalog id in decimal.
SELECT r.request_id, r.ts,
       coalesce(r.uid, 'anon-' || md5(CAST(r.request_id AS VARCHAR))) AS visitor,
       p.product_id, p.title, p.category, p.price
FROM page_requests r
JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR)
