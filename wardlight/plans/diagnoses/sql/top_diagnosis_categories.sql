SELECT admission_type,
       row_number() OVER (PARTITION BY admission_type ORDER BY diagnosed DESC, icd_version, category)::INT AS position,
       icd_version, category, diagnosed AS admissions,
       100 * diagnosed / (SELECT count(DISTINCT hadm_id) FROM admissions
                          WHERE admission_type IS NOT DISTINCT FROM c.admission_type) AS share_pct
FROM (SELECT admission_type, icd_version, left(icd_code, 3) AS category, count(DISTINCT hadm_id) AS diagnosed
      FROM admissions JOIN diagnoses_icd USING (hadm_id)
      WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL GROUP BY ALL) c
QUALIFY position <= 10
