-- uses: admissions_summary, record_volumes
SELECT volumes.*, hospital_death_admissions,
       if(admissions = 0, 0, printf('%.2f', hospital_death_admissions / admissions * 100)::DOUBLE) AS mortality_rate_pct,
       printf('%.2f', middle)::DOUBLE AS median_los_days, long_los_admissions,
       if(admissions = 0, 0, printf('%.2f', long_los_admissions / admissions * 100)::DOUBLE) AS long_los_rate_pct,
       icu_admissions
FROM record_volumes volumes POSITIONAL JOIN (
    SELECT coalesce(sum(mortality_flag), 0)::BIGINT AS hospital_death_admissions,
           coalesce(sum(long_los_flag), 0)::BIGINT AS long_los_admissions,
           coalesce(sum(icu_flag), 0)::BIGINT AS icu_admissions,
           (quantile_disc(los_days, 0.5) - quantile_disc(-los_days, 0.5)) / 2 AS middle
    FROM admissions_summary)
