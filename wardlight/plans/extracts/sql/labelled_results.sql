SELECT labevent_id, subject_id, hadm_id, itemid, charttime, label, fluid, category
FROM labevents LEFT JOIN d_labitems USING (itemid)
