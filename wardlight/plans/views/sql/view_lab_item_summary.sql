-- uses: lab_summary
SELECT * EXCLUDE (first_charttime, last_charttime, abnormal_rate_pct, missing_numeric_value_rate_pct) FROM lab_summary
