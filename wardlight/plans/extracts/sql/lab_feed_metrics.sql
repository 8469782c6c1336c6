-- uses: judged_results
SELECT 'lab_event_count' AS metric, count(*) AS value FROM judged_results
UNION ALL SELECT 'abnormal_count', count(*) FROM judged_results WHERE is_abnormal
UNION ALL SELECT 'missing_numeric_value_count', count(*) FROM judged_results WHERE is_missing
