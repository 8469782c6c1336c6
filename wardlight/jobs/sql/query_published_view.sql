-- uses: view_admissions_summary
SELECT * FROM view_admissions_summary
