-- Copies are identical rows, so distinct rows are the requests.
SELECT DISTINCT request_id, ts, uid, product_id, user_agent, referrer, logged_at
FROM page_requests
