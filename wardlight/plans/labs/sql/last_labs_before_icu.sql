-- uses: distinct_icu_stays, judged_results
SELECT stay_id, itemid, labevent_id, charttime, finite_value AS valuenum, epoch(intime - charttime) / 3600 AS hours_before
FROM distinct_icu_stays JOIN judged_results USING (subject_id)
WHERE itemid IS NOT NULL AND finite_value IS NOT NULL AND charttime BETWEEN intime - INTERVAL 48 HOURS AND intime
QUALIFY row_number() OVER (PARTITION BY stay_id, itemid ORDER BY charttime DESC, labevent_id DESC) = 1
