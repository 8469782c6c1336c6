-- uses: distinct_admissions
SELECT subject_id, later.hadm_id, later.began AS admitted_at, fatal.hadm_id AS fatal_hadm_id,
       epoch(later.began - fatal.ended) / 86400 AS days_after_death
FROM distinct_admissions later JOIN distinct_admissions fatal USING (subject_id)
WHERE fatal.died AND later.began > fatal.ended
QUALIFY row_number() OVER (PARTITION BY later.hadm_id ORDER BY fatal.ended, fatal.hadm_id) = 1
    AND later.hadm_id <> fatal.hadm_id
