-- uses: admission_activity
SELECT subject_id, hadm_id, nullif(diagnosis_count, 0) AS diagnosis_count,
       if(lab_event_count > 0, COLUMNS('lab_'), NULL), if(icu_rows > 0, COLUMNS('icu_flag|icu_stay_count'), NULL),
       icu_days AS total_icu_los_days, first_icu_intime, last_icu_outtime
FROM admission_activity
