-- uses: headline_figures, icu_utilization
SELECT icu_stays, icu_admissions,
       (SELECT coalesce(sum(icu_los_days), 0) FROM icu_utilization) AS total_icu_los_days,
       (SELECT median(icu_los_days) FROM icu_utilization) AS median_icu_los_days
FROM headline_figures
