-- uses: hospital_stays
SELECT subject_id, a.hadm_id AS hadm_id_a, b.hadm_id AS hadm_id_b,
       epoch(least(a.ended, b.ended) - greatest(a.began, b.began)) / 3600 AS overlap_hours
FROM hospital_stays a JOIN hospital_stays b USING (subject_id)
WHERE a.hadm_id < b.hadm_id AND overlap_hours > 0
