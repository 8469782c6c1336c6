SELECT * FROM admissions WHERE subject_id IS NULL OR hadm_id IS NULL OR admittime IS NULL OR dischtime IS NULL
