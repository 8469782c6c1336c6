SELECT i.subject_id, i.hadm_id, stay_id, intime, outtime,
       CASE WHEN isinf(los) THEN los WHEN NOT isnan(los) THEN round_even(los * 100, 0) / 100 END AS icu_los_days,
       admission_type, hospital_expire_flag
FROM icustays i LEFT JOIN admissions a ON i.hadm_id IS NOT DISTINCT FROM a.hadm_id
