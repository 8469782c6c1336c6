-- uses: admission_outcomes
SELECT subject_id, hadm_id, los_days, long_los_flag,
       coalesce(dischtime >= admittime + INTERVAL 7 DAYS, false)::INT AS unrounded_long_los_flag
FROM admission_outcomes
