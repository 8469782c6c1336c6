-- uses: view_data_quality_checks
SELECT * FROM view_data_quality_checks WHERE check_name = 'duplicate_hadm_id'
