-- uses: headline_figures
SELECT patients, admissions, icu_stays, diagnosis_rows, lab_events, mortality_rate_pct, median_los_days,
       long_los_rate_pct
FROM headline_figures
