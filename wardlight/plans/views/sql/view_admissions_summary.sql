-- uses: timed_admissions, view_admission_length_of_stay, view_admission_mortality_flags, admission_view_measures
SELECT a.subject_id, a.hadm_id, gender, anchor_age, a.admittime, a.dischtime, los_days, long_los_flag, mortality_flag,
       m.* EXCLUDE (hadm_id), a.* EXCLUDE (subject_id, hadm_id, admittime, dischtime, hospital_expire_flag)
FROM timed_admissions a
LEFT JOIN patients USING (subject_id)
LEFT JOIN view_admission_length_of_stay USING (hadm_id)
LEFT JOIN view_admission_mortality_flags USING (hadm_id)
LEFT JOIN admission_view_measures m USING (hadm_id)
