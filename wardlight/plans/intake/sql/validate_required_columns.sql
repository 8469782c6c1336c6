-- uses: required_tables, resolve_input_files
WITH headers AS (
    SELECT file_id,
           list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> '')[1]
               AS line,
           list_transform(regexp_extract_all(',' || coalesce(line, ''), ',((?:"[^"]*")+|[^,]*)', 1),
                          lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS names
    FROM raw_files),
judged AS (
    SELECT delivery_id, table_name, list_filter(required, lambda name: NOT list_contains(names, name)) AS absent,
           CASE WHEN file_id IS NULL THEN 'missing_file' WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
    FROM resolve_input_files JOIN required_tables USING (table_name) LEFT JOIN headers USING (file_id))
SELECT delivery_id, table_name, status,
       CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END AS missing_columns,
       bool_and(status = 'ok') OVER (PARTITION BY delivery_id) AS delivery_accepted
FROM judged
