-- uses: parsed_admission_times
SELECT subject_id, hadm_id, admittime, dischtime, concat_ws(',',
    if(hadm_id IS NOT NULL AND count(*) OVER (PARTITION BY hadm_id) > 1, 'duplicate_hadm_id', NULL),
    if(subject_id IS NULL OR hadm_id IS NULL, 'missing_required_ids', NULL),
    if(admittime IS NULL OR dischtime IS NULL, 'missing_admission_dates', NULL),
    if(admitted_at IS NULL OR discharged_at IS NULL, 'invalid_admission_dates', NULL),
    if(discharged_at < admitted_at, 'impossible_negative_los', NULL),
    if(EXISTS (FROM patients WHERE subject_id = a.subject_id), NULL, 'orphan_admission_subject_id')) AS reasons
FROM parsed_admission_times a QUALIFY reasons <> ''
