-- uses: timed_admissions
SELECT *, rank() OVER (ORDER BY admissions DESC) AS admission_rank
FROM (SELECT DISTINCT subject_id FROM patients) p,
     (SELECT count(DISTINCT hadm_id) AS admissions, min(admittime) AS first_admittime, max(admittime) AS last_admittime
      FROM timed_admissions WHERE subject_id = p.subject_id),
     (SELECT EXISTS (FROM timed_admissions WHERE subject_id = p.subject_id AND hospital_expire_flag = 1) AS died),
     (SELECT count(DISTINCT stay_id) AS icu_stays FROM icustays WHERE subject_id = p.subject_id),
     (SELECT count(DISTINCT icd_version || ':' || icd_code) AS distinct_diagnoses
      FROM diagnoses_icd WHERE subject_id = p.subject_id),
     (SELECT count(DISTINCT labevent_id) AS lab_results,
             count(DISTINCT labevent_id) FILTER (hadm_id IS NULL) AS unlinked_lab_results
      FROM labevents WHERE subject_id = p.subject_id)
