-- uses: distinct_icu_stays
SELECT stay_id, hadm_id, (row_number() OVER in_order)::INT AS stay_number, lag(stay_id) OVER in_order AS previous_stay_id,
       epoch(intime - lag(outtime) OVER in_order) / 3600 AS gap_hours,
       coalesce(gap_hours BETWEEN 0 AND 48, false) AS early_return
FROM distinct_icu_stays WHERE hadm_id IS NOT NULL AND intime IS NOT NULL
WINDOW in_order AS (PARTITION BY hadm_id ORDER BY intime, stay_id)
