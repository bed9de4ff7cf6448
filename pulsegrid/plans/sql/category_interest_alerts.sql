WITH views AS (
    SELECT DISTINCT r.request_id, r.uid, p.category, p.product_id, r.logged_at
    FROM page_requests r JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR)
    WHERE r.uid IS NOT NULL AND p.category IS NOT NULL)
SELECT request_id, uid, category, product_id, logged_at FROM (
    SELECT *, lag(logged_at) OVER (PARTITION BY uid, category ORDER BY logged_at, request_id) AS before FROM views)
WHERE before IS NULL OR logged_at > before + INTERVAL 7 DAY
