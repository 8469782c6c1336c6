-- uses: admissions_summary, view_admissions_summary
WITH summary_values AS (
    FROM (SELECT hadm_id, count(*)::DOUBLE AS "rows", max(COLUMNS('los|diagnosis|lab'))::DOUBLE
          FROM admissions_summary GROUP BY hadm_id)
    UNPIVOT INCLUDE NULLS (summary_value FOR measure IN (COLUMNS(* EXCLUDE (hadm_id))))),
view_values AS (
    FROM (SELECT hadm_id, count(*)::DOUBLE AS "rows", max(COLUMNS('los|diagnosis|lab'))::DOUBLE
          FROM (SELECT * RENAME (missing_numeric_lab_value_count AS missing_lab_value_count) FROM view_admissions_summary)
          GROUP BY hadm_id)
    UNPIVOT INCLUDE NULLS (view_value FOR measure IN (COLUMNS(* EXCLUDE (hadm_id)))))
SELECT hadm_id, measure, summary_value, view_value
FROM summary_values JOIN view_values USING (hadm_id, measure)
WHERE summary_value IS DISTINCT FROM view_value AND coalesce(abs(summary_value - view_value) > 0.006, true)
