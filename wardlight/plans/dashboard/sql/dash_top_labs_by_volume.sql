-- uses: lab_summary
SELECT row_number() OVER (ORDER BY lab_event_count DESC, itemid, label, fluid, category)::INT AS position,
       itemid, label, fluid, category, lab_event_count, abnormal_rate_pct, missing_numeric_value_rate_pct
FROM lab_summary QUALIFY position <= 15
