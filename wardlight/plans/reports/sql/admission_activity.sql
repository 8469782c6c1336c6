-- uses: admission_outcomes, judged_results
SELECT a.*, (icu_stay_count > 0)::INT AS icu_flag, d.*, l.*, i.*
FROM admission_outcomes a,
     (SELECT count(*) AS diagnosis_count FROM diagnoses_icd WHERE hadm_id IS NOT DISTINCT FROM a.hadm_id) d,
     (SELECT count(*) AS lab_event_count, count(*) FILTER (is_abnormal) AS abnormal_lab_count,
             count(*) FILTER (is_missing) AS missing_lab_value_count
      FROM judged_results WHERE hadm_id = a.hadm_id) l,
     (SELECT count(DISTINCT stay_id) AS icu_stay_count, sum(los) FILTER (NOT isnan(los)) AS icu_days,
             min(intime) AS first_icu_intime, max(outtime) AS last_icu_outtime, count(*) AS icu_rows
      FROM icustays WHERE hadm_id = a.hadm_id) i
