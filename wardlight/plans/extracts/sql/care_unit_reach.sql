SELECT careunit, count(DISTINCT hadm_id) AS distinct_admissions, count(DISTINCT subject_id) AS distinct_patients
FROM transfers GROUP BY careunit
