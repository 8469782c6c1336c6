-- uses: keyed_tables, duplicate_key_report
SELECT table_name, coalesce(sum(surplus_rows), 0)::BIGINT AS surplus_rows
FROM keyed_tables LEFT JOIN duplicate_key_report USING (table_name) GROUP BY table_name
