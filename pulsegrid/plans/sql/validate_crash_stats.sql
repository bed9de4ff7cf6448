-- Rows breaking the record rules, first broken rule as the reason.
SELECT report_id,
       CASE WHEN summary IS NULL OR ctype IS NULL OR pv IS NULL OR uv IS NULL THEN 'null_field'
            ELSE 'uv_above_pv' END AS reason
FROM crash_stats
WHERE summary IS NULL OR ctype IS NULL OR pv IS NULL OR uv IS NULL OR uv > pv
