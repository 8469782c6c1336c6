-- uses: admission_activity
SELECT a.subject_id, hadm_id, gender, anchor_age, admittime, dischtime, los_days, long_los_flag, mortality_flag,
       icu_flag, icu_stay_count, coalesce(icu_days, 0) AS total_icu_los_days, diagnosis_count, lab_event_count,
       abnormal_lab_count, missing_lab_value_count, admission_type, admission_location, discharge_location,
       insurance, language, marital_status, race, anchor_year, anchor_year_group, first_icu_intime, last_icu_outtime
FROM admission_activity a LEFT JOIN patients p ON a.subject_id IS NOT DISTINCT FROM p.subject_id
