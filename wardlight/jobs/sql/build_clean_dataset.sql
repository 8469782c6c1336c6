-- uses: timed_admissions
WITH sound_admissions AS (
    FROM timed_admissions SEMI JOIN patients USING (subject_id) WHERE hadm_id IS NOT NULL AND admittime <= dischtime
), judged AS (
    SELECT 'patients' AS table_name, subject_id, subject_id::VARCHAR AS row_key, true AS dated, true AS linked
    FROM patients
    UNION ALL SELECT 'd_icd_diagnoses', NULL, icd_version || ':' || icd_code, true, true FROM d_icd_diagnoses
    UNION ALL SELECT 'd_labitems', NULL, itemid::VARCHAR, true, true FROM d_labitems
    UNION ALL
    SELECT 'admissions', subject_id, hadm_id::VARCHAR, admittime <= dischtime,
           subject_id IN (SELECT subject_id FROM patients)
    FROM timed_admissions
    UNION ALL
    SELECT 'diagnoses_icd', subject_id, hadm_id || ':' || icd_version || ':' || icd_code, true,
           hadm_id IN (SELECT hadm_id FROM sound_admissions)
    FROM diagnoses_icd
    UNION ALL
    SELECT 'labevents', subject_id, labevent_id::VARCHAR, true,
           itemid IN (SELECT itemid FROM d_labitems)
           AND (hadm_id IS NULL OR hadm_id IN (SELECT hadm_id FROM sound_admissions))
    FROM labevents
    UNION ALL
    SELECT 'transfers', subject_id, transfer_id::VARCHAR, true,
           hadm_id IS NULL OR hadm_id IN (SELECT hadm_id FROM sound_admissions)
    FROM transfers
    UNION ALL
    SELECT 'icustays', subject_id, stay_id::VARCHAR, true, hadm_id IN (SELECT hadm_id FROM sound_admissions) FROM icustays
), faults AS (
    SELECT *, CASE WHEN row_key IS NULL THEN 'missing_key' WHEN dated IS NOT TRUE THEN 'bad_dates'
                   WHEN linked IS NOT TRUE THEN 'orphan' END AS fault
    FROM judged
), outcomes AS (
    -- The patient is the first column in which the rows of one key can differ, and the only one counted.
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, fault ORDER BY subject_id NULLS LAST) AS place
    FROM faults
)
SELECT table_name, coalesce(fault, if(place = 1, 'kept', 'duplicate')) AS outcome, count(*) AS row_count,
       count(DISTINCT subject_id) AS distinct_patients
FROM outcomes GROUP BY ALL
