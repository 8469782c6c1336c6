SELECT * EXCLUDE (los) FROM icustays i WHERE NOT EXISTS (FROM admissions WHERE hadm_id = i.hadm_id)
