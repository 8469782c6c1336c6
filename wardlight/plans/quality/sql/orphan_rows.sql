SELECT 'orphan_admission_subject_id' AS check_name, subject_id AS missing_key, subject_id FROM admissions c
WHERE NOT EXISTS (FROM patients WHERE subject_id IS NOT DISTINCT FROM c.subject_id)
UNION ALL
SELECT 'orphan_diagnosis_hadm_id', hadm_id, subject_id FROM diagnoses_icd c
WHERE NOT EXISTS (FROM admissions WHERE hadm_id IS NOT DISTINCT FROM c.hadm_id)
UNION ALL
SELECT 'orphan_lab_hadm_id', hadm_id, subject_id FROM labevents c
WHERE hadm_id IS NOT NULL AND NOT EXISTS (FROM admissions WHERE hadm_id = c.hadm_id)
UNION ALL
SELECT 'orphan_lab_itemid', itemid, subject_id FROM labevents c
WHERE NOT EXISTS (FROM d_labitems WHERE itemid IS NOT DISTINCT FROM c.itemid)
UNION ALL
SELECT 'orphan_transfer_hadm_id', hadm_id, subject_id FROM transfers c
WHERE hadm_id IS NOT NULL AND NOT EXISTS (FROM admissions WHERE hadm_id = c.hadm_id)
UNION ALL
SELECT 'orphan_icu_hadm_id', hadm_id, subject_id FROM icustays c
WHERE NOT EXISTS (FROM admissions WHERE hadm_id IS NOT DISTINCT FROM c.hadm_id)
