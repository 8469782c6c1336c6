SELECT DISTINCT hadm_id, icd_version || ':' || icd_code AS diagnosis
FROM diagnoses_icd WHERE hadm_id IS NOT NULL AND diagnosis IS NOT NULL
