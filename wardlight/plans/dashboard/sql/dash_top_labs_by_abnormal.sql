-- uses: lab_summary
SELECT row_number() OVER (ORDER BY abnormal_count DESC, itemid, label, fluid, category)::INT AS position,
       itemid, label, fluid, category, abnormal_count, lab_event_count, abnormal_rate_pct
FROM lab_summary QUALIFY position <= 15
