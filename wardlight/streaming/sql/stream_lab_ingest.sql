SELECT CASE WHEN subject_id IS NULL THEN 'missing_subject_id'
            WHEN charttime IS NULL THEN 'missing_charttime'
            WHEN NOT EXISTS (FROM d_labitems WHERE itemid = l.itemid) THEN 'orphan_lab_itemid'
            WHEN hadm_id IS NOT NULL AND NOT EXISTS (FROM admissions WHERE hadm_id = l.hadm_id) THEN 'orphan_lab_hadm_id'
            ELSE 'accepted' END AS outcome,
       itemid, count(DISTINCT labevent_id) AS results, min(labevent_id) AS min_labevent_id,
       max(labevent_id) AS max_labevent_id
FROM labevents l GROUP BY outcome, itemid
