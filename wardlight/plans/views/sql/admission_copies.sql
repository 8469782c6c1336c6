SELECT subject_id, hadm_id, count(*) AS copies FROM admissions GROUP BY ALL
