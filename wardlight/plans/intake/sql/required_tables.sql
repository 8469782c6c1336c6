SELECT table_name, folder, string_split(required, ' ') AS required FROM (VALUES
    ('patients', 'hosp', 'subject_id gender anchor_age anchor_year anchor_year_group'),
    ('admissions', 'hosp', 'subject_id hadm_id admittime dischtime admission_type admission_location '
        || 'discharge_location insurance language marital_status race hospital_expire_flag'),
    ('diagnoses_icd', 'hosp', 'subject_id hadm_id seq_num icd_code icd_version'),
    ('d_icd_diagnoses', 'hosp', 'icd_code icd_version long_title'),
    ('labevents', 'hosp', 'subject_id hadm_id itemid charttime valuenum flag'),
    ('d_labitems', 'hosp', 'itemid label fluid category'),
    ('transfers', 'hosp', 'subject_id hadm_id transfer_id eventtype intime outtime'),
    ('icustays', 'icu', 'subject_id hadm_id stay_id intime outtime los')
) tables(table_name, folder, required)
