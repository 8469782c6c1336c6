-- uses: judged_results
SELECT labevent_id, subject_id, itemid, finite_value AS valuenum, lag(labevent_id) OVER in_order AS previous_labevent_id,
       lag(finite_value) OVER in_order AS previous_value,
       epoch(charttime - lag(charttime) OVER in_order) / 3600 AS hours_between
FROM (SELECT DISTINCT * FROM judged_results)
WHERE subject_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL AND finite_value IS NOT NULL
WINDOW in_order AS (PARTITION BY subject_id, itemid ORDER BY charttime, labevent_id)
QUALIFY hours_between <= 72 AND finite_value > 0 AND previous_value > 0
    AND (finite_value >= 2 * previous_value OR previous_value >= 2 * finite_value)
