WITH cells AS (
    SELECT 'patients' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM patients)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'admissions' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM admissions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'diagnoses_icd' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM diagnoses_icd)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'd_icd_diagnoses' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM d_icd_diagnoses)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'labevents' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM labevents)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'd_labitems' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM d_labitems)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transfers' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM transfers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'icustays' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM icustays)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(found) AS row_count,
       count(found) FILTER (cell IS NULL OR (column_type = 'DOUBLE' AND cell LIKE '%nan')) AS missing_count,
       count(*) FILTER (replace(cell, ' ', '') = '') AS blank_count,
       count(DISTINCT CASE WHEN column_type <> 'DOUBLE' THEN cell WHEN cell = '-0.0' THEN '0.0'
                           WHEN cell NOT LIKE '%nan' THEN cell END) AS distinct_values,
       if(row_count = 0, 0, 100 * (row_count - missing_count - blank_count) / row_count) AS complete_pct
FROM (
    SELECT 'patients' AS table_name, column_name, column_type FROM (DESCRIBE patients)
    UNION ALL SELECT 'admissions' AS table_name, column_name, column_type FROM (DESCRIBE admissions)
    UNION ALL SELECT 'diagnoses_icd' AS table_name, column_name, column_type FROM (DESCRIBE diagnoses_icd)
    UNION ALL SELECT 'd_icd_diagnoses' AS table_name, column_name, column_type FROM (DESCRIBE d_icd_diagnoses)
    UNION ALL SELECT 'labevents' AS table_name, column_name, column_type FROM (DESCRIBE labevents)
    UNION ALL SELECT 'd_labitems' AS table_name, column_name, column_type FROM (DESCRIBE d_labitems)
    UNION ALL SELECT 'transfers' AS table_name, column_name, column_type FROM (DESCRIBE transfers)
    UNION ALL SELECT 'icustays' AS table_name, column_name, column_type FROM (DESCRIBE icustays)
)
LEFT JOIN (SELECT *, true AS found FROM cells) USING (table_name, column_name)
GROUP BY table_name, column_name
