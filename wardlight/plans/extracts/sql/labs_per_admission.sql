-- uses: merge_lab_rollups
SELECT * EXCLUDE (first_charttime, last_charttime) FROM merge_lab_rollups
