SELECT subject_id, min(charttime) AS first_charttime, max(charttime) AS last_charttime FROM labevents GROUP BY subject_id
