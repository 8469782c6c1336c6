WITH versions AS (
    FROM (SELECT DISTINCT ON (hadm_id) * FROM admissions WHERE hadm_id IS NOT NULL ORDER BY ALL NULLS LAST)
    UNION ALL BY NAME
    SELECT DISTINCT * FROM admission_updates WHERE hadm_id IS NOT NULL AND change_type IN ('upsert', 'delete')
), fields AS (
    SELECT hadm_id, update_id, recorded_at, coalesce(change_type = 'delete', false) AS gone,
           unnest(['subject_id', 'admittime', 'dischtime', 'admission_type', 'admission_location', 'discharge_location',
                   'insurance', 'language', 'marital_status', 'race', 'hospital_expire_flag']) AS column_name,
           unnest([subject_id::VARCHAR, admittime, dischtime, admission_type, admission_location, discharge_location,
                   insurance, language, marital_status, race, hospital_expire_flag::VARCHAR]) AS written
    FROM versions
), changes AS (
    SELECT hadm_id, update_id, recorded_at,
           CASE WHEN gone THEN 'deleted' WHEN lag(gone, 1, true) OVER in_turn THEN 'inserted' ELSE 'corrected' END
               AS change_kind,
           column_name, lag(if(gone, NULL, written)) OVER in_turn AS old_value, if(gone, NULL, written) AS new_value
    FROM fields WINDOW in_turn AS (PARTITION BY hadm_id, column_name ORDER BY update_id NULLS FIRST)
)
SELECT *, lead(update_id) OVER (PARTITION BY hadm_id, column_name ORDER BY update_id) AS superseded_by
FROM changes WHERE update_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
