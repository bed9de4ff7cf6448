-- Products between 100 and 500 and their distinct requests, by brand.
SELECT p.brand, count(DISTINCT p.product_id) AS products,
       count(DISTINCT CASE WHEN r.request_id IS NOT NULL THEN p.product_id END) AS viewed_products,
       count(DISTINCT r.request_id) AS views
FROM products p LEFT JOIN page_requests r ON r.product_id = p.product_id::VARCHAR
WHERE p.price >= 100 AND p.price < 500 GROUP BY p.brand
