SELECT 'patients' AS table_name, subject_id AS key_value, t::TEXT AS whole_row FROM patients t
UNION ALL SELECT 'admissions', hadm_id, t::TEXT FROM admissions t
UNION ALL SELECT 'icustays', stay_id, t::TEXT FROM icustays t
UNION ALL SELECT 'transfers', transfer_id, t::TEXT FROM transfers t
UNION ALL SELECT 'labevents', labevent_id, t::TEXT FROM labevents t
UNION ALL SELECT 'd_labitems', itemid, t::TEXT FROM d_labitems t
