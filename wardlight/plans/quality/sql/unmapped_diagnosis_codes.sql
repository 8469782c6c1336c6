SELECT icd_code, icd_version,
       CASE WHEN icd_code IS NULL OR icd_version IS NULL THEN 'missing'
            WHEN EXISTS (FROM d_icd_diagnoses WHERE icd_version = u.icd_version
                         AND icd_code = replace(replace(upper(u.icd_code), ' ', ''), '.', '')) THEN 'formatting'
            WHEN EXISTS (FROM d_icd_diagnoses WHERE icd_code = u.icd_code) THEN 'other_version'
            ELSE 'unlisted' END AS cause,
       diagnosis_rows, distinct_admissions
FROM (SELECT icd_code, icd_version, count(*) AS diagnosis_rows, count(DISTINCT hadm_id) AS distinct_admissions
      FROM diagnoses_icd ANTI JOIN d_icd_diagnoses USING (icd_code, icd_version) GROUP BY ALL) u
