-- uses: admission_outcomes
SELECT subject_id, hadm_id, mortality_flag FROM admission_outcomes
