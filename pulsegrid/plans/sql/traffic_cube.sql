WITH views AS (
    SELECT DISTINCT r.request_id, CAST(timezone('UTC', r.ts) AS DATE) AS view_date, p.category, p.brand,
        coalesce(r.uid, 'anon-' || md5(CAST(r.request_id AS VARCHAR))) AS visitor
    FROM page_requests r JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR))
SELECT view_date, category, brand, grouping(view_date) = 1 AS all_dates, grouping(category) = 1 AS all_categories,
    grouping(brand) = 1 AS all_brands, count(*) AS pv, count(DISTINCT visitor) AS uv
FROM views GROUP BY CUBE (view_date, category, brand) HAVING count(*) > 0
