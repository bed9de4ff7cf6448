-- Requests, late requests (> 10 min) and the largest delay per UTC day.
WITH d AS (SELECT DISTINCT request_id, ts, logged_at FROM page_requests)
SELECT CAST(timezone('UTC', ts) AS DATE) AS served_date,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(ts) > 600000000)::BIGINT AS late_requests,
       max(floor((epoch_us(logged_at) - epoch_us(ts)) / 1000000))::BIGINT AS max_delay_seconds
FROM d
GROUP BY 1
