SELECT labevent_id, subject_id, hadm_id, itemid, charttime, storetime,
       coalesce(lower(flag) = 'abnormal', false) AS is_abnormal,
       coalesce(isnan(valuenum), true) AS is_missing,
       CASE WHEN isfinite(valuenum) THEN valuenum END AS finite_value
FROM labevents
