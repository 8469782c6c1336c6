-- uses: timed_admissions
SELECT *, round_even(epoch(dischtime - admittime) / 86400 * 100, 0) / 100 AS los_days,
       coalesce(los_days >= 7, false)::INT AS long_los_flag, coalesce(hospital_expire_flag, 0) AS mortality_flag
FROM timed_admissions
