SELECT hadm_id AS admission_id, subject_id AS patient_id, admission_type, admission_location AS admitted_from,
       'admissions' AS source_table
FROM admissions
