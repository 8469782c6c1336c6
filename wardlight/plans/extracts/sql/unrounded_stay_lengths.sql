-- uses: timed_admissions
SELECT subject_id, hadm_id, epoch(dischtime - admittime) / 86400 AS elapsed_days FROM timed_admissions
