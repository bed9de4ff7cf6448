-- The stored catalog equals the table.
SELECT product_id, title, category, price, brand FROM products
