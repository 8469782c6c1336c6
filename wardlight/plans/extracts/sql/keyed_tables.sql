SELECT unnest(['patients', 'admissions', 'icustays', 'transfers', 'labevents', 'd_labitems']) AS table_name
