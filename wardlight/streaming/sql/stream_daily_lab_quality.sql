-- uses: judged_results
SELECT charttime::DATE AS day, count(*) AS lab_events, count(*) FILTER (is_abnormal) AS abnormal_count,
       count(*) FILTER (is_missing) AS missing_numeric_value_count, count(*) FILTER (hadm_id IS NULL) AS unlinked_count,
       count(*) FILTER (storetime > charttime + INTERVAL 24 HOURS) AS late_count
FROM judged_results WHERE charttime IS NOT NULL GROUP BY day
