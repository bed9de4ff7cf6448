-- Request rows naming no catalog id.
SELECT r.request_id, r.ts, r.uid, r.product_id
FROM page_requests r
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE r.product_id = CAST(p.product_id AS VARCHAR))
