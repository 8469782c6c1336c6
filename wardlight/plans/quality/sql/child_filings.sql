SELECT 'diagnoses_icd' AS table_name, hadm_id, subject_id FROM diagnoses_icd
UNION ALL SELECT 'labevents', hadm_id, subject_id FROM labevents
UNION ALL SELECT 'transfers', hadm_id, subject_id FROM transfers
UNION ALL SELECT 'icustays', hadm_id, subject_id FROM icustays
