-- uses: distinct_admissions
SELECT * FROM distinct_admissions WHERE subject_id IS NOT NULL AND began <= ended
