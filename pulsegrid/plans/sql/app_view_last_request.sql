-- The struct of time and id picks the latest request, then the largest id.
SELECT v.view_id, v.product_id, v.ts, max(struct_pack(t := r.ts, id := r.request_id)).id AS request_id, max(r.ts) AS request_ts
FROM app_views v LEFT JOIN (SELECT DISTINCT request_id, ts, product_id FROM page_requests) r
  ON r.product_id = CAST(v.product_id AS VARCHAR) AND r.ts <= v.ts
GROUP BY ALL
