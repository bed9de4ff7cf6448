-- PV and UV rows as one tagged feed.
WITH e AS (
  SELECT topic_partition, msg_offset, created_at, try(decode(payload)) AS txt
  FROM view_topic_log WHERE topic = 'views'),
d AS (
  SELECT topic_partition, msg_offset, created_at,
         json_extract_string(txt, '$.user') AS "user",
         json_extract_string(txt, '$.action') AS action,
         json_extract_string(txt, '$.productId') AS product_id,
         json_extract_string(txt, '$.productType') AS category
  FROM e WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'),
ok AS (SELECT * FROM d WHERE "user" IS NOT NULL AND action IS NOT NULL
                              AND product_id IS NOT NULL AND category IS NOT NULL),
w AS (SELECT to_timestamp((epoch_us(created_at) // 2000000) * 2) AS window_start, category, "user" FROM ok),
agg AS (SELECT window_start, category, count(*)::BIGINT AS pv, count(DISTINCT "user")::BIGINT AS uv
        FROM w GROUP BY 1, 2)
SELECT window_start, category, 'PV' AS metric, pv AS value FROM agg
UNION ALL
SELECT window_start, category, 'UV' AS metric, uv AS value FROM agg
