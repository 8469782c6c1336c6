-- uses: headline_figures
SELECT metric, value, CASE metric
           WHEN 'patients' THEN 'Rows in the patient table, repeats included.'
           WHEN 'admissions' THEN 'Rows in the admission table, repeats included.'
           WHEN 'icu_stays' THEN 'Rows in the ICU stay table.'
           WHEN 'diagnosis_rows' THEN 'Coded diagnoses on record.'
           WHEN 'lab_events' THEN 'Lab results on record, with or without an admission.'
           WHEN 'hospital_death_admissions' THEN 'Admissions that ended in the patient''s death.'
           WHEN 'mortality_rate_pct' THEN 'Deaths per hundred admissions.'
           WHEN 'median_los_days' THEN 'The middle length of a hospital stay, in days.'
           WHEN 'long_los_admissions' THEN 'Admissions that lasted 7 days or more.'
           WHEN 'long_los_rate_pct' THEN 'Stays of 7 days or more per hundred admissions.'
           WHEN 'icu_admissions' THEN 'Admissions that included intensive care.'
       END AS definition
FROM (SELECT COLUMNS(*)::DOUBLE FROM headline_figures) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
