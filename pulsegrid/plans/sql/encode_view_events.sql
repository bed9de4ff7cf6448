-- JSON view event of every matching request row; no productType when null.
WITH m AS (
  SELECT r.request_id,
         coalesce(r.uid, 'anon-' || md5(CAST(r.request_id AS VARCHAR))) AS visitor,
         r.product_id AS product_text, p.category
  FROM page_requests r
  JOIN products p ON r.product_id = CAST(p.product_id AS VARCHAR))
SELECT request_id,
       CASE WHEN category IS NULL
            THEN json_object('user', visitor, 'action', 'view', 'productId', product_text)
            ELSE json_object('user', visitor, 'action', 'view', 'productId', product_text,
                             'productType', category) END::VARCHAR AS payload
FROM m
