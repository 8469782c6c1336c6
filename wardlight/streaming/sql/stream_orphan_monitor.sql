-- uses: child_filings
SELECT hadm_id, count(*) FILTER (table_name = 'labevents') AS lab_rows,
       count(*) FILTER (table_name = 'transfers') AS transfer_rows, count(*) FILTER (table_name = 'icustays') AS icu_rows
FROM child_filings ANTI JOIN admissions USING (hadm_id)
WHERE hadm_id IS NOT NULL AND table_name <> 'diagnoses_icd' GROUP BY hadm_id
