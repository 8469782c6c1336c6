-- uses: hospital_stays
SELECT labevent_id, l.subject_id, first(hadm_id ORDER BY began DESC, hadm_id) AS linked_hadm_id,
       count(hadm_id) AS candidate_admissions
FROM (SELECT DISTINCT labevent_id, subject_id, charttime FROM labevents WHERE hadm_id IS NULL) l
LEFT JOIN hospital_stays s ON s.subject_id = l.subject_id AND charttime BETWEEN began AND ended
GROUP BY labevent_id, l.subject_id
