-- uses: view_admission_length_of_stay, view_admission_mortality_flags, view_admission_icu_flags, view_admission_diagnosis_counts, view_admission_lab_summary, view_admissions_summary, view_diagnosis_profile, view_lab_item_summary, view_data_quality_checks
SELECT 'admission_length_of_stay' AS view_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM view_admission_length_of_stay)) AS header
FROM view_admission_length_of_stay
UNION ALL
SELECT 'admission_mortality_flags' AS view_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM view_admission_mortality_flags)) AS header
FROM view_admission_mortality_flags
UNION ALL
SELECT 'admission_icu_flags' AS view_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM view_admission_icu_flags)) AS header
FROM view_admission_icu_flags
UNION ALL
SELECT 'admission_diagnosis_counts' AS view_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM view_admission_diagnosis_counts)) AS header
FROM view_admission_diagnosis_counts
UNION ALL
SELECT 'admission_lab_summary' AS view_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM view_admission_lab_summary)) AS header
FROM view_admission_lab_summary
UNION ALL
SELECT 'admissions_summary' AS view_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM view_admissions_summary)) AS header
FROM view_admissions_summary
UNION ALL
SELECT 'diagnosis_profile' AS view_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM view_diagnosis_profile)) AS header
FROM view_diagnosis_profile
UNION ALL
SELECT 'lab_item_summary' AS view_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM view_lab_item_summary)) AS header
FROM view_lab_item_summary
UNION ALL
SELECT 'data_quality_checks' AS view_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM view_data_quality_checks)) AS header
FROM view_data_quality_checks
