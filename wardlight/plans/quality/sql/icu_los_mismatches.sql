SELECT stay_id, hadm_id, CASE WHEN NOT isnan(los) THEN los END AS recorded_days,
       (epoch_us(outtime) - epoch_us(intime)) / 1e6 / 86400 AS elapsed_days,
       CASE WHEN intime IS NULL OR outtime IS NULL THEN 'missing_time'
            WHEN outtime < intime THEN 'negative_interval'
            WHEN recorded_days IS NULL THEN 'missing_los'
            WHEN abs(recorded_days - elapsed_days) > 0.01 THEN 'los_differs' END AS issue
FROM icustays WHERE issue IS NOT NULL
