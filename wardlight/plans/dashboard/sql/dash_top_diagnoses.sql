-- uses: diagnosis_profile
SELECT row_number() OVER (ORDER BY distinct_admissions DESC, diagnosis_rows DESC, icd_code, icd_version, long_title)::INT
           AS position, *
FROM diagnosis_profile QUALIFY position <= 15
