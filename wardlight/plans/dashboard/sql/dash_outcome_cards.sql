-- uses: headline_figures
SELECT hospital_death_admissions, mortality_rate_pct, median_los_days, long_los_admissions FROM headline_figures
