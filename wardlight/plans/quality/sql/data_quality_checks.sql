-- uses: timed_admissions, judged_results, admissions_summary, orphan_rows
SELECT check_name, table_name, if(issue_count = 0, 'PASS', 'WARN') AS status, issue_count, details FROM (VALUES
    ('duplicate_subject_id', 'patients', 'Patient rows that repeat an earlier id.',
     (SELECT count(*) - count(DISTINCT [subject_id]) FROM patients)),
    ('duplicate_hadm_id', 'admissions', 'Admission rows that repeat an earlier id.',
     (SELECT count(*) - count(DISTINCT [hadm_id]) FROM admissions)),
    ('missing_required_ids', 'admissions', 'Admissions that lack their own id or their patient''s.',
     (SELECT count(*) FROM admissions WHERE subject_id IS NULL OR hadm_id IS NULL)),
    ('missing_admission_dates', 'admissions', 'Admissions with no entry for one of their two times.',
     (SELECT count(*) FROM admissions WHERE admittime IS NULL OR dischtime IS NULL)),
    ('invalid_admission_dates', 'admissions', 'Admissions with a time that is absent or cannot be read.',
     (SELECT count(*) FROM timed_admissions WHERE admittime IS NULL OR dischtime IS NULL)),
    ('impossible_negative_los', 'admissions', 'Admissions that end before they begin.',
     (SELECT count(*) FROM timed_admissions WHERE admittime > dischtime)),
    ('orphan_admission_subject_id', 'admissions', 'Admissions of a patient who is not on record.',
     (SELECT count(*) FROM orphan_rows WHERE check_name = 'orphan_admission_subject_id')),
    ('orphan_diagnosis_hadm_id', 'diagnoses_icd', 'Diagnoses that belong to no known admission.',
     (SELECT count(*) FROM orphan_rows WHERE check_name = 'orphan_diagnosis_hadm_id')),
    ('orphan_lab_hadm_id', 'labevents', 'Lab results that name an unknown admission.',
     (SELECT count(*) FROM orphan_rows WHERE check_name = 'orphan_lab_hadm_id')),
    ('orphan_lab_itemid', 'labevents', 'Lab results of a test that the dictionary does not list.',
     (SELECT count(*) FROM orphan_rows WHERE check_name = 'orphan_lab_itemid')),
    ('orphan_transfer_hadm_id', 'transfers', 'Patient moves that name an unknown admission.',
     (SELECT count(*) FROM orphan_rows WHERE check_name = 'orphan_transfer_hadm_id')),
    ('orphan_icu_hadm_id', 'icustays', 'ICU stays that belong to no known admission.',
     (SELECT count(*) FROM orphan_rows WHERE check_name = 'orphan_icu_hadm_id')),
    ('missing_lab_numeric_value', 'labevents', 'Lab results without a number, as is normal for some tests.',
     (SELECT count(*) FROM judged_results WHERE is_missing)),
    ('long_los_threshold_check', 'admissions_summary', 'Long stays, which are watched but are no defect.',
     (SELECT count(*) FROM admissions_summary WHERE long_los_flag = 1))
) checks(check_name, table_name, details, issue_count)
