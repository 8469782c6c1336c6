-- uses: admission_diagnoses
WITH RECURSIVE
population AS (SELECT count(DISTINCT hadm_id) FROM admission_diagnoses),
found(hadm_id, diagnoses, newest, set_size) AS (
    SELECT hadm_id, diagnosis, diagnosis, 1 FROM admission_diagnoses
    UNION ALL
    SELECT hadm_id, diagnoses || '|' || diagnosis, diagnosis, set_size + 1
    FROM found JOIN admission_diagnoses USING (hadm_id)
    WHERE diagnosis > newest AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY diagnoses, diagnosis) >= greatest(5, (FROM population) / 1000))
SELECT diagnoses, set_size, count(*) AS admissions, 100 * count(*) / (FROM population) AS support_pct
FROM found WHERE set_size > 1 GROUP BY diagnoses, set_size
