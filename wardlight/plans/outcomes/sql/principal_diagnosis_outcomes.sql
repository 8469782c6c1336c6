-- uses: admissions_summary
SELECT icd_code, icd_version, count(*) AS admissions, count(*) FILTER (died) AS deaths,
       sum(long_stay)::BIGINT AS long_los_admissions, sum(in_icu)::BIGINT AS icu_admissions,
       median(stay_days) AS median_los_days, 100 * deaths / count(*) AS mortality_rate_pct
FROM (SELECT hadm_id, bool_or(mortality_flag = 1) AS died, max(los_days) AS stay_days,
             max(long_los_flag) AS long_stay, max(icu_flag) AS in_icu
      FROM admissions_summary GROUP BY hadm_id)
JOIN (FROM diagnoses_icd WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY seq_num NULLS LAST, icd_version, icd_code) = 1)
USING (hadm_id)
GROUP BY icd_code, icd_version
