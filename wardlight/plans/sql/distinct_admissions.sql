-- uses: timed_admissions
SELECT hadm_id, min(subject_id) AS subject_id, min(admittime) AS began, max(dischtime) AS ended,
       count(*) FILTER (hospital_expire_flag = 1) > 0 AS died,
       min(admission_type) AS admission_type, min(insurance) AS insurance
FROM timed_admissions WHERE hadm_id IS NOT NULL GROUP BY hadm_id
