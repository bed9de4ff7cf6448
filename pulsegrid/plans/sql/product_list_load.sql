-- Products numbered from 0 in list order.
SELECT row_number() OVER (ORDER BY category NULLS FIRST, title NULLS FIRST, price NULLS FIRST,
                                   brand NULLS FIRST) - 1 AS product_id,
       title, category, price, brand
FROM products
