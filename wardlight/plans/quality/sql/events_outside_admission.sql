-- uses: hospital_stays
SELECT table_name, hadm_id, count(*) AS timed_rows,
       count(*) FILTER (moment < began) AS rows_before, count(*) FILTER (moment > ended) AS rows_after,
       max(CASE WHEN moment < began THEN epoch(began - moment) WHEN moment > ended THEN epoch(moment - ended) END) / 3600
           AS max_hours_outside
FROM (SELECT 'labevents' AS table_name, hadm_id, charttime AS moment FROM labevents
      UNION ALL SELECT 'icustays', hadm_id, intime FROM icustays)
JOIN hospital_stays USING (hadm_id)
WHERE moment IS NOT NULL
GROUP BY table_name, hadm_id HAVING rows_before + rows_after > 0
