-- uses: icu_utilization
SELECT admission_type, count(DISTINCT stay_id) AS icu_stays, count(DISTINCT hadm_id) AS distinct_admissions,
       round_even((quantile_disc(icu_los_days, 0.5) - quantile_disc(-icu_los_days, 0.5)) / 2 * 100, 0) / 100
           AS median_icu_los_days,
       round_even(avg(round(icu_los_days * 100)), 0) / 100 AS average_icu_los_days,
       coalesce(sum(hospital_expire_flag), 0)::BIGINT AS hospital_death_admissions,
       if(distinct_admissions = 0, 0, printf('%.2f', hospital_death_admissions / distinct_admissions * 100)::DOUBLE)
           AS icu_mortality_rate_pct
FROM icu_utilization GROUP BY admission_type
