SELECT labevent_id, subject_id, hadm_id, itemid, charttime, if(isnan(valuenum), NULL, valuenum) AS valuenum, flag
FROM labevents WHERE flag ILIKE 'abnormal'
