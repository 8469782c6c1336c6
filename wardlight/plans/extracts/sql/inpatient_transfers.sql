SELECT * FROM transfers WHERE hadm_id IS NOT NULL
