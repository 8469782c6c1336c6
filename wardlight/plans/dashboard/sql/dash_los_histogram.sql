-- uses: admissions_summary
SELECT floor(los_days) AS bin_start, floor(los_days) + 1 AS bin_end, count(*) AS admissions
FROM admissions_summary GROUP BY ALL
