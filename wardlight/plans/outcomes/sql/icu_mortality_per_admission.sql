SELECT admission_type, count(DISTINCT hadm_id) AS icu_admissions, count(DISTINCT stay_id) AS icu_stays,
       count(DISTINCT hadm_id) FILTER (hospital_expire_flag = 1) AS deaths,
       100 * deaths / icu_admissions AS icu_mortality_rate_pct
FROM admissions JOIN icustays USING (hadm_id) GROUP BY admission_type
