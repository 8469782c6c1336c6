-- uses: hospital_stays
WITH marked AS (
    SELECT *, coalesce(began > max(ended) OVER earlier + INTERVAL 24 HOURS, true) AS opens
    FROM hospital_stays
    WINDOW earlier AS (PARTITION BY subject_id ORDER BY began, hadm_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT subject_id, episode_number, first(hadm_id ORDER BY began, hadm_id) AS first_hadm_id,
       min(began) AS episode_start, max(ended) AS episode_end, count(*) AS admissions,
       epoch(episode_end - episode_start) / 86400 AS episode_days
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY subject_id ORDER BY began, hadm_id)::INT AS episode_number FROM marked)
GROUP BY subject_id, episode_number
