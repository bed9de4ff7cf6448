-- Brute force: pair every visitor's products, count distinct visitors per pair.
WITH v AS (SELECT DISTINCT r.uid, p.product_id FROM page_requests r
           JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR)
           WHERE r.uid IS NOT NULL),
c AS (SELECT a.product_id AS a, b.product_id AS b, count(*)::BIGINT AS co
      FROM v a JOIN v b ON a.uid = b.uid AND a.product_id <> b.product_id GROUP BY 1, 2),
q AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY co DESC, b)::INTEGER AS place FROM c)
SELECT a AS product_id, place, b AS also_viewed_id, co AS co_visitors FROM q WHERE place <= 10
