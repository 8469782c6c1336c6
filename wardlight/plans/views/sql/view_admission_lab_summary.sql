-- uses: admission_copies, judged_results
SELECT subject_id, hadm_id, copies * identified AS lab_event_count, copies * abnormal AS abnormal_lab_count,
       copies * if(results = 0, 1, missing) AS missing_numeric_lab_value_count, first_lab_charttime, last_lab_charttime
FROM admission_copies a,
     (SELECT count(*) AS results, count(itemid) AS identified, count(*) FILTER (is_abnormal) AS abnormal,
             count(*) FILTER (is_missing) AS missing,
             min(charttime) AS first_lab_charttime, max(charttime) AS last_lab_charttime
      FROM judged_results WHERE hadm_id = a.hadm_id)
