WITH spans AS (
    SELECT hadm_id, intime, outtime, true AS is_stay FROM icustays
    UNION ALL
    SELECT hadm_id, intime, outtime, false FROM transfers WHERE careunit IN (SELECT first_careunit FROM icustays)
), pieces AS (
    SELECT hadm_id, moment AS began, lead(moment) OVER (PARTITION BY hadm_id ORDER BY moment) AS ended
    FROM (SELECT DISTINCT hadm_id, unnest([intime, outtime]) AS moment FROM spans)
), covered AS (
    SELECT hadm_id, epoch(ended - began) / 3600 AS hours, bool_or(is_stay) AS in_stay, bool_or(NOT is_stay) AS in_move
    FROM pieces JOIN spans USING (hadm_id)
    WHERE intime <= began AND ended <= outtime
    GROUP BY hadm_id, began, ended
)
SELECT hadm_id, sum(if(in_stay AND in_move, hours, 0)) AS shared_hours, sum(if(in_move, 0, hours)) AS stay_only_hours,
       sum(if(in_stay, 0, hours)) AS transfer_only_hours
FROM covered GROUP BY hadm_id HAVING stay_only_hours + transfer_only_hours > 0
