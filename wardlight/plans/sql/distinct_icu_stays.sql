SELECT stay_id, min(subject_id) AS subject_id, min(hadm_id) AS hadm_id, min(first_careunit) AS careunit,
       min(intime) AS intime, max(outtime) AS outtime
FROM icustays WHERE stay_id IS NOT NULL GROUP BY stay_id
