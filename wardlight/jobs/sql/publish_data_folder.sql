-- uses: hospital_kpis, admission_outcomes_summary, diagnosis_profile, lab_summary, icu_utilization_summary, data_quality_checks, admissions_summary, icu_utilization
SELECT 'hospital_kpis' AS output_name, 'public' AS tier, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM hospital_kpis)) AS header
FROM hospital_kpis
UNION ALL
SELECT 'admission_outcomes_summary' AS output_name, 'public' AS tier, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM admission_outcomes_summary)) AS header
FROM admission_outcomes_summary
UNION ALL
SELECT 'diagnosis_profile' AS output_name, 'public' AS tier, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM diagnosis_profile)) AS header
FROM diagnosis_profile
UNION ALL
SELECT 'lab_summary' AS output_name, 'public' AS tier, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM lab_summary)) AS header
FROM lab_summary
UNION ALL
SELECT 'icu_utilization_summary' AS output_name, 'public' AS tier, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM icu_utilization_summary)) AS header
FROM icu_utilization_summary
UNION ALL
SELECT 'data_quality_checks' AS output_name, 'public' AS tier, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM data_quality_checks)) AS header
FROM data_quality_checks
UNION ALL
SELECT 'admissions_summary' AS output_name, 'private' AS tier, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM admissions_summary)) AS header
FROM admissions_summary
UNION ALL
SELECT 'icu_utilization' AS output_name, 'private' AS tier, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM icu_utilization)) AS header
FROM icu_utilization
