WITH deciding AS (
    FROM admission_updates WHERE hadm_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY update_id DESC) = 1)
SELECT *, NULL::BIGINT AS update_id FROM admissions ANTI JOIN deciding USING (hadm_id)
UNION ALL BY NAME
SELECT * EXCLUDE (recorded_at, change_type) FROM deciding WHERE change_type = 'upsert'
