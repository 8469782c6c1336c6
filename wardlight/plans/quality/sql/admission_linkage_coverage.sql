SELECT admission_type, count(DISTINCT hadm_id) AS admissions,
       count(DISTINCT hadm_id) FILTER (patient) AS with_patient,
       count(DISTINCT hadm_id) FILTER (diagnosed) AS with_diagnoses,
       count(DISTINCT hadm_id) FILTER (tested) AS with_labs,
       count(DISTINCT hadm_id) FILTER (moved) AS with_transfers,
       count(DISTINCT hadm_id) FILTER (in_icu) AS with_icu_stays,
       count(DISTINCT hadm_id) FILTER (patient AND diagnosed AND tested AND moved) AS fully_linked,
       100 * fully_linked / admissions AS fully_linked_pct
FROM (SELECT admission_type, hadm_id, subject_id IN (SELECT subject_id FROM patients) AS patient,
             hadm_id IN (SELECT hadm_id FROM diagnoses_icd) AS diagnosed,
             hadm_id IN (SELECT hadm_id FROM labevents) AS tested,
             hadm_id IN (SELECT hadm_id FROM transfers) AS moved,
             hadm_id IN (SELECT hadm_id FROM icustays) AS in_icu
      FROM admissions WHERE hadm_id IS NOT NULL)
GROUP BY admission_type
