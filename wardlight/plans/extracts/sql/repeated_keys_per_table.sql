-- uses: keyed_tables, duplicate_key_report
SELECT table_name, count(copies) AS repeated_keys
FROM keyed_tables LEFT JOIN duplicate_key_report USING (table_name) GROUP BY table_name
