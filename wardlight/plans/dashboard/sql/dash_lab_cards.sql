-- uses: lab_summary
SELECT *, if(lab_events = 0, 0, printf('%.2f', missing_numeric_value_count / lab_events * 100)::DOUBLE)
              AS missing_numeric_value_rate_pct
FROM (SELECT coalesce(sum(lab_event_count), 0)::BIGINT AS lab_events,
             coalesce(sum(abnormal_count), 0)::BIGINT AS abnormal_count,
             coalesce(sum(missing_numeric_value_count), 0)::BIGINT AS missing_numeric_value_count
      FROM lab_summary)
