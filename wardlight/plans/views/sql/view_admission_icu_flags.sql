-- uses: admission_copies
SELECT subject_id, hadm_id, (icu_stay_count > 0)::INT AS icu_flag, icu_stay_count, first_icu_intime, last_icu_outtime,
       coalesce(round(try_cast(printf('%.15g', copies * total) AS DECIMAL(38, 18)), 2)::DOUBLE, total, 0)
           AS total_icu_los_days
FROM admission_copies a,
     (SELECT count(DISTINCT stay_id) AS icu_stay_count, min(intime) AS first_icu_intime,
             max(outtime) AS last_icu_outtime, sum(los) FILTER (NOT isnan(los)) AS total
      FROM icustays WHERE hadm_id = a.hadm_id)
