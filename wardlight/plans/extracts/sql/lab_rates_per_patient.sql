-- uses: judged_results
SELECT subject_id, count(*) AS lab_event_count, count(*) FILTER (is_abnormal) AS abnormal_count,
       count(*) FILTER (is_missing) AS missing_numeric_value_count,
       printf('%.2f', abnormal_count / lab_event_count * 100)::DOUBLE AS abnormal_rate_pct,
       printf('%.2f', missing_numeric_value_count / lab_event_count * 100)::DOUBLE AS missing_numeric_value_rate_pct
FROM judged_results GROUP BY subject_id
