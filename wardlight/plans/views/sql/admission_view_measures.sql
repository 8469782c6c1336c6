-- uses: view_admission_icu_flags, view_admission_diagnosis_counts, view_admission_lab_summary
SELECT hadm_id, icu_flag, icu_stay_count, total_icu_los_days, diagnosis_count,
       lab_event_count, abnormal_lab_count, missing_numeric_lab_value_count
FROM view_admission_icu_flags
JOIN view_admission_diagnosis_counts USING (hadm_id)
JOIN view_admission_lab_summary USING (hadm_id)
