-- uses: distinct_admissions, judged_results
SELECT hadm_id, itemid, count(*) AS results, count(*) FILTER (is_abnormal) AS abnormal_results,
       min(finite_value) AS min_value, max(finite_value) AS max_value,
       first(finite_value ORDER BY charttime, labevent_id) FILTER (finite_value IS NOT NULL) AS earliest_value
FROM (SELECT DISTINCT * FROM judged_results) JOIN distinct_admissions USING (hadm_id)
WHERE itemid IS NOT NULL AND charttime >= began AND charttime < began + INTERVAL 24 HOURS
GROUP BY hadm_id, itemid
