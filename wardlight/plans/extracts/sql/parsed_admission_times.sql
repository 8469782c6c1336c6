-- uses: timed_admissions
SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, t.admittime AS admitted_at, t.dischtime AS discharged_at
FROM admissions a POSITIONAL JOIN timed_admissions t
