-- Exact numbers; the job's estimates equal them while a week has fewer visitors than a sketch keeps.
WITH visits AS (
    SELECT DISTINCT date_trunc('week', timezone('UTC', r.ts))::DATE AS week_start, p.category, r.uid
    FROM page_requests r JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR)
    WHERE r.uid IS NOT NULL AND p.category IS NOT NULL),
sizes AS (SELECT week_start, category, count(*) AS n FROM visits GROUP BY ALL),
common AS (
    SELECT a.week_start, a.category AS category_a, b.category AS category_b, count(*) AS n
    FROM visits a JOIN visits b ON a.week_start = b.week_start AND a.uid = b.uid AND a.category < b.category GROUP BY ALL)
SELECT a.week_start, a.category AS category_a, b.category AS category_b, coalesce(c.n, 0)::DOUBLE AS shared,
    (a.n + b.n - coalesce(c.n, 0))::DOUBLE AS either
FROM sizes a JOIN sizes b ON a.week_start = b.week_start AND a.category < b.category
LEFT JOIN common c ON c.week_start = a.week_start AND c.category_a = a.category AND c.category_b = b.category
