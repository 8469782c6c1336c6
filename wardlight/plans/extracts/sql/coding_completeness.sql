SELECT icd_version, count(*) AS diagnosis_rows, count(icd_code) AS with_icd_code, count(seq_num) AS with_seq_num,
       count(hadm_id) AS with_hadm_id
FROM diagnoses_icd GROUP BY icd_version
