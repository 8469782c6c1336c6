SELECT coded.*, long_title
FROM diagnoses_icd coded LEFT JOIN d_icd_diagnoses listed
  ON coded.icd_code IS NOT DISTINCT FROM listed.icd_code AND coded.icd_version IS NOT DISTINCT FROM listed.icd_version
