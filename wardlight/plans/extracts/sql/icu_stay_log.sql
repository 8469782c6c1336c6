SELECT * EXCLUDE (los) FROM icustays ORDER BY subject_id, hadm_id, intime, stay_id
