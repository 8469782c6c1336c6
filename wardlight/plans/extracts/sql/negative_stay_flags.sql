-- uses: view_admission_length_of_stay
SELECT subject_id, hadm_id, negative_los_flag FROM view_admission_length_of_stay
