-- uses: titled_diagnoses
SELECT icd_code, icd_version, long_title, count(*) AS diagnosis_rows,
       count(DISTINCT hadm_id) AS distinct_admissions, count(DISTINCT subject_id) AS distinct_patients
FROM titled_diagnoses GROUP BY ALL
