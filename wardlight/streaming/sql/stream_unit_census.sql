SELECT careunit, count(*) AS occupants, min(intime) AS longest_present_since
FROM (FROM transfers WHERE hadm_id IS NOT NULL AND intime IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY intime DESC, transfer_id DESC) = 1)
WHERE outtime IS NULL AND eventtype IS DISTINCT FROM 'discharge' GROUP BY careunit
