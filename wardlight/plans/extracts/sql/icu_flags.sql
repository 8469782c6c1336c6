SELECT subject_id, hadm_id, (EXISTS (FROM icustays WHERE hadm_id = a.hadm_id AND stay_id IS NOT NULL))::INT AS icu_flag
FROM admissions a
