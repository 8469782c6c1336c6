-- uses: required_tables
SELECT *, bool_and(candidates > 0) OVER (PARTITION BY delivery_id) AS delivery_complete
FROM (
    SELECT d.delivery_id, table_name, count(file_id) OVER (PARTITION BY d.delivery_id, table_name) AS candidates,
           file_id, path
    FROM (SELECT delivery_id, unnest((SELECT list(t) FROM required_tables t), max_depth := 2)
          FROM (SELECT DISTINCT delivery_id FROM raw_files)) d
    LEFT JOIN (SELECT *, string_split(lower(path), '/') AS segments FROM raw_files) f
      ON f.delivery_id = d.delivery_id AND segments[-1] IN (table_name || '.csv', table_name || '.csv.gz')
    QUALIFY row_number() OVER (
        PARTITION BY d.delivery_id, table_name ORDER BY list_contains(segments, folder) DESC, length(path), path) = 1)
