-- Visitors of each weekly cohort that are active in each later week.
WITH w AS (SELECT DISTINCT uid, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week
           FROM page_requests WHERE uid IS NOT NULL),
f AS (SELECT uid, min(week) AS cohort_week FROM w GROUP BY uid),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_number, cohort_size, count(*) AS visitors,
       count(*) / cohort_size AS retention
FROM w JOIN f USING (uid) JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
