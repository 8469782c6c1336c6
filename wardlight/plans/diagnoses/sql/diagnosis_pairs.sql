-- uses: admission_diagnoses
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY diagnosis) AS total FROM admission_diagnoses)
SELECT a.diagnosis AS diagnosis_a, b.diagnosis AS diagnosis_b, count(*) AS shared_admissions,
       a.total AS admissions_a, b.total AS admissions_b,
       count(*) * (SELECT count(DISTINCT hadm_id) FROM counted) / (a.total * b.total) AS lift
FROM counted a JOIN counted b USING (hadm_id)
WHERE a.diagnosis < b.diagnosis
GROUP BY a.diagnosis, b.diagnosis, a.total, b.total HAVING count(*) >= 5
