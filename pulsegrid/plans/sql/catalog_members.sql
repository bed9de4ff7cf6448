-- Distinct non-null categories as stored.
SELECT DISTINCT category FROM products WHERE category IS NOT NULL
