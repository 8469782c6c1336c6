-- uses: admission_copies
SELECT subject_id, hadm_id,
       copies * (SELECT count(icd_code) FROM diagnoses_icd WHERE hadm_id = a.hadm_id) AS diagnosis_count
FROM admission_copies a
