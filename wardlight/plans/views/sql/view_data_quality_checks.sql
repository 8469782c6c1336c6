-- uses: timed_admissions, repeated_keys_per_table
SELECT * FROM (VALUES
    ('duplicate_subject_id', 'patients',
     (SELECT repeated_keys FROM repeated_keys_per_table WHERE table_name = 'patients'),
     'Duplicate patient IDs'),
    ('duplicate_hadm_id', 'admissions',
     (SELECT repeated_keys FROM repeated_keys_per_table WHERE table_name = 'admissions'),
     'Duplicate admission IDs'),
    ('invalid_or_missing_admission_dates', 'admissions',
     (SELECT count(*) - count(*) FILTER (admittime <= dischtime) FROM timed_admissions),
     'Missing timestamps or discharge before admission'),
    ('orphan_admission_subject_id', 'admissions',
     (SELECT count(*) FROM admissions ANTI JOIN patients USING (subject_id)),
     'Admissions with subject_id not found in patients'),
    ('orphan_diagnosis_hadm_id', 'diagnoses_icd',
     (SELECT count(*) FROM diagnoses_icd ANTI JOIN admissions USING (hadm_id)),
     'Diagnosis rows with hadm_id not found in admissions'),
    ('orphan_lab_hadm_id', 'labevents',
     (SELECT count(hadm_id) FROM labevents ANTI JOIN admissions USING (hadm_id)),
     'Lab rows with non-null hadm_id not found in admissions'),
    ('orphan_icu_hadm_id', 'icustays',
     (SELECT count(*) FROM icustays ANTI JOIN admissions USING (hadm_id)),
     'ICU stays with hadm_id not found in admissions')
) checks(check_name, table_name, issue_count, details)
