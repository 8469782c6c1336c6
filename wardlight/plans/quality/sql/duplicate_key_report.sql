-- uses: keyed_rows
SELECT table_name, key_value, count(*) AS copies, copies - 1 AS surplus_rows, count(DISTINCT whole_row) AS versions
FROM keyed_rows GROUP BY table_name, key_value HAVING copies > 1
