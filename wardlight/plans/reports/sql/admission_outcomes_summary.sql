-- uses: admissions_summary
SELECT admission_type, count(DISTINCT hadm_id) AS admissions,
       sum(mortality_flag)::BIGINT AS hospital_death_admissions,
       sum(long_los_flag)::BIGINT AS long_los_admissions,
       sum(icu_flag)::BIGINT AS icu_admissions,
       round_even((quantile_disc(los_days, 0.5) - quantile_disc(-los_days, 0.5)) / 2 * 100, 0) / 100 AS median_los_days,
       round_even(avg(round(los_days * 100)::BIGINT), 0) / 100 AS average_los_days,
       sum(diagnosis_count)::BIGINT AS diagnosis_rows,
       sum(lab_event_count)::BIGINT AS lab_events,
       if(admissions = 0, 0, printf('%.2f', hospital_death_admissions / admissions * 100)::DOUBLE) AS mortality_rate_pct,
       if(admissions = 0, 0, printf('%.2f', long_los_admissions / admissions * 100)::DOUBLE) AS long_los_rate_pct,
       if(admissions = 0, 0, printf('%.2f', icu_admissions / admissions * 100)::DOUBLE) AS icu_admission_rate_pct
FROM admissions_summary GROUP BY admission_type
