SELECT admission_location, count(DISTINCT hadm_id) AS distinct_admissions, count(DISTINCT subject_id) AS distinct_patients
FROM admissions GROUP BY admission_location ORDER BY distinct_admissions DESC, distinct_patients DESC, admission_location
