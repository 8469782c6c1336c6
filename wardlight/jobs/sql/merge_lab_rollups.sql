-- uses: judged_results
SELECT hadm_id, count(*) AS lab_event_count, count(*) FILTER (is_abnormal) AS abnormal_lab_count,
       count(*) FILTER (is_missing) AS missing_lab_value_count,
       min(charttime) AS first_charttime, max(charttime) AS last_charttime
FROM judged_results WHERE hadm_id IS NOT NULL GROUP BY hadm_id
