-- Brute force: links of five co-visitors or more, components by recursive closure.
WITH RECURSIVE v AS (SELECT DISTINCT r.uid, p.product_id FROM page_requests r
           JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR)
           WHERE r.uid IS NOT NULL),
e AS (SELECT a.product_id AS a, b.product_id AS b
      FROM v a JOIN v b ON a.uid = b.uid AND a.product_id <> b.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5),
reach(a, b) AS (SELECT a, a FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a)
SELECT a AS product_id, min(b) AS component_id FROM reach GROUP BY a
