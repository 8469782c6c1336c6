SELECT * FROM diagnoses_icd d WHERE NOT EXISTS (FROM admissions WHERE hadm_id IS NOT DISTINCT FROM d.hadm_id)
