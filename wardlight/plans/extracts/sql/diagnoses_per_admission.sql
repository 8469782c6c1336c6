SELECT hadm_id, count(*) AS diagnosis_count FROM diagnoses_icd GROUP BY hadm_id
