-- Cookie visitors with a bot user agent, or requesting at least 20% of the catalog.
WITH r AS (SELECT DISTINCT request_id, uid, product_id, user_agent FROM page_requests WHERE uid IS NOT NULL),
v AS (SELECT uid, count(*)::BIGINT AS requests,
             coalesce(bool_or(regexp_matches(user_agent, '(?i)(bot|crawler|spider)')), false) AS bot_agent
      FROM r GROUP BY uid),
p AS (SELECT r.uid, count(DISTINCT c.product_id)::BIGINT AS products
      FROM r JOIN products c ON r.product_id = CAST(c.product_id AS VARCHAR) GROUP BY r.uid)
SELECT v.uid, v.requests, coalesce(p.products, 0)::BIGINT AS products,
       coalesce(p.products, 0) / (SELECT count(*) FROM products) AS catalog_share, v.bot_agent
FROM v LEFT JOIN p ON v.uid = p.uid
WHERE v.bot_agent OR coalesce(p.products, 0) / (SELECT count(*) FROM products) >= 0.2
