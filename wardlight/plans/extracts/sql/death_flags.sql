-- uses: admission_outcomes
SELECT subject_id, hadm_id, discharge_location, hospital_expire_flag, mortality_flag FROM admission_outcomes
