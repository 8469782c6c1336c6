-- uses: admission_activity
SELECT subject_id, hadm_id, diagnosis_count, lab_event_count, abnormal_lab_count, missing_lab_value_count, icu_flag,
       icu_stay_count, coalesce(icu_days, 0) AS total_icu_los_days, first_icu_intime, last_icu_outtime
FROM admission_activity
