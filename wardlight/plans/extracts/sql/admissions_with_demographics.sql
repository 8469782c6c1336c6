-- uses: admissions_summary
SELECT subject_id, hadm_id, admission_type, gender, anchor_age, anchor_year, anchor_year_group FROM admissions_summary
