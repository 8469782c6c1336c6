-- uses: hospital_stays
SELECT s.hadm_id, s.subject_id, n.hadm_id AS next_hadm_id, epoch(n.began - s.ended) / 86400 AS gap_days,
       coalesce(gap_days <= 30, false) AS readmitted
FROM hospital_stays s
LEFT JOIN hospital_stays n ON n.subject_id = s.subject_id AND n.hadm_id <> s.hadm_id AND n.began >= s.ended
WHERE NOT s.died
QUALIFY row_number() OVER (PARTITION BY s.hadm_id ORDER BY n.began, n.hadm_id) = 1
