SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'admissions' AS table_name, count(*) AS row_count FROM admissions
UNION ALL SELECT 'diagnoses_icd' AS table_name, count(*) AS row_count FROM diagnoses_icd
UNION ALL SELECT 'd_icd_diagnoses' AS table_name, count(*) AS row_count FROM d_icd_diagnoses
UNION ALL SELECT 'labevents' AS table_name, count(*) AS row_count FROM labevents
UNION ALL SELECT 'd_labitems' AS table_name, count(*) AS row_count FROM d_labitems
UNION ALL SELECT 'transfers' AS table_name, count(*) AS row_count FROM transfers
UNION ALL SELECT 'icustays' AS table_name, count(*) AS row_count FROM icustays
