-- Sorted distinct product ids per non-null category.
SELECT category,
       list_sort(list_distinct(list(product_id))) AS product_ids,
       count(DISTINCT product_id)::BIGINT AS n_products
FROM products
WHERE category IS NOT NULL
GROUP BY category
