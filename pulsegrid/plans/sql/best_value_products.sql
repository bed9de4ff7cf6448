WITH items AS (
    SELECT p.product_id, p.category, p.price, count(DISTINCT r.request_id) AS views
    FROM products p LEFT JOIN page_requests r ON r.product_id = CAST(p.product_id AS VARCHAR)
    WHERE p.category IS NOT NULL AND p.price IS NOT NULL GROUP BY ALL)
SELECT * FROM items i
WHERE NOT EXISTS (SELECT 1 FROM items o WHERE o.category = i.category AND o.price < i.price AND o.views > i.views)
