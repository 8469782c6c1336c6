SELECT a.subject_id, a.hadm_id, count(transfer_id) AS moves FROM admissions a LEFT JOIN transfers USING (hadm_id) GROUP BY ALL
