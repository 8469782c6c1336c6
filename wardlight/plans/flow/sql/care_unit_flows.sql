SELECT from_place, to_place, count(*) AS moves, count(DISTINCT hadm_id) AS distinct_admissions,
       median(epoch(arrival - intime) / 3600) AS median_hours,
       count(*) FILTER (outtime < arrival) AS gaps, count(*) FILTER (outtime > arrival) AS overlapping_moves
FROM (SELECT *, lead(from_place) OVER in_order AS to_place, lead(intime) OVER in_order AS arrival
      FROM (SELECT DISTINCT *, CASE WHEN eventtype = 'discharge' THEN 'discharge' ELSE careunit END AS from_place
            FROM transfers WHERE hadm_id IS NOT NULL AND intime IS NOT NULL)
      WINDOW in_order AS (PARTITION BY hadm_id ORDER BY intime, transfer_id))
WHERE arrival IS NOT NULL GROUP BY ALL
