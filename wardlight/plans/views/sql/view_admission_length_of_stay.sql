-- uses: timed_admissions
SELECT subject_id, hadm_id, admittime, dischtime,
       sign(elapsed) * ((abs(elapsed) + 432) // 864) / 100 AS los_days,
       coalesce(elapsed < 0, false)::INT AS negative_los_flag,
       coalesce(elapsed >= 604800, false)::INT AS long_los_flag
FROM (SELECT *, date_diff('second', admittime, dischtime) AS elapsed FROM timed_admissions)
