-- Catalog rows whose decimal id text some request names exactly.
SELECT product_id, title, category, price, brand
FROM products
WHERE CAST(product_id AS VARCHAR) IN (SELECT product_id FROM page_requests)
