-- uses: data_quality_checks
SELECT count(*) AS total_checks, count(*) FILTER (status = 'PASS') AS passed_checks,
       count(*) FILTER (status = 'WARN') AS warning_checks, sum(issue_count)::BIGINT AS total_issues
FROM data_quality_checks
