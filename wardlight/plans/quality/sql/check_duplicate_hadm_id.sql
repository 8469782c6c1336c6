-- uses: data_quality_checks
SELECT * FROM data_quality_checks WHERE check_name = 'duplicate_hadm_id'
