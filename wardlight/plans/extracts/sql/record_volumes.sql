SELECT (SELECT count(*) FROM patients) AS patients, (SELECT count(*) FROM admissions) AS admissions,
       (SELECT count(*) FROM icustays) AS icu_stays, (SELECT count(*) FROM diagnoses_icd) AS diagnosis_rows,
       (SELECT count(*) FROM labevents) AS lab_events
