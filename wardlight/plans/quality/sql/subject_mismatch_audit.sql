-- uses: child_filings
SELECT table_name, hadm_id, subject_id AS filed_subject_id, list_min(owners) AS admission_subject_id,
       count(*) AS mismatched_rows
FROM child_filings
JOIN (SELECT hadm_id, list(DISTINCT subject_id) AS owners FROM admissions WHERE subject_id IS NOT NULL GROUP BY hadm_id)
USING (hadm_id)
WHERE NOT list_contains(owners, subject_id)
GROUP BY ALL
