-- uses: icu_utilization
SELECT report, admission_type, icd_code, icd_version, itemid, count(DISTINCT subject_id) AS patients
FROM (SELECT 'admission_outcomes_summary' AS report, subject_id, admission_type FROM admissions
      UNION ALL BY NAME SELECT 'icu_utilization_summary' AS report, subject_id, admission_type FROM icu_utilization
      UNION ALL BY NAME SELECT 'diagnosis_profile' AS report, subject_id, icd_code, icd_version FROM diagnoses_icd
      UNION ALL BY NAME SELECT 'lab_summary' AS report, subject_id, itemid FROM labevents)
GROUP BY ALL HAVING patients < 11
