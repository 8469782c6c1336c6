-- uses: judged_results
SELECT itemid, label, fluid, category, count(*) AS lab_event_count,
       count(DISTINCT hadm_id) AS distinct_admissions, count(DISTINCT subject_id) AS distinct_patients,
       count(*) FILTER (is_abnormal) AS abnormal_count, count(*) FILTER (is_missing) AS missing_numeric_value_count,
       min(charttime) AS first_charttime, max(charttime) AS last_charttime,
       printf('%.2f', abnormal_count / lab_event_count * 100)::DOUBLE AS abnormal_rate_pct,
       printf('%.2f', missing_numeric_value_count / lab_event_count * 100)::DOUBLE AS missing_numeric_value_rate_pct
FROM judged_results LEFT JOIN d_labitems USING (itemid) GROUP BY itemid, label, fluid, category
