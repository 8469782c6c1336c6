-- uses: orphan_rows
SELECT check_name, missing_key, count(*) AS orphan_rows, count(DISTINCT subject_id) AS distinct_patients
FROM orphan_rows GROUP BY ALL
