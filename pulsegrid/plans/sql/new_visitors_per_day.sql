-- Active and first-time cookie visitors per UTC day.
WITH d AS (SELECT DISTINCT uid, CAST(timezone('UTC', ts) AS DATE) AS view_date
           FROM page_requests WHERE uid IS NOT NULL),
f AS (SELECT uid, min(view_date) AS first_date FROM d GROUP BY uid)
SELECT d.view_date, count(*)::BIGINT AS active_visitors,
       count(*) FILTER (WHERE d.view_date = f.first_date)::BIGINT AS new_visitors
FROM d JOIN f USING (uid) GROUP BY d.view_date
