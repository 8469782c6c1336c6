-- uses: distinct_admissions
SELECT insurance, count(*) AS admissions, count(*) FILTER (died) AS observed_deaths, sum(expected) AS expected_deaths,
       observed_deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM (SELECT *, avg(died::INT) OVER (PARTITION BY admission_type, age >= 45, age >= 65, age >= 80) AS expected
      FROM (SELECT *, (SELECT max(anchor_age) FROM patients WHERE subject_id = a.subject_id) AS age
            FROM distinct_admissions a))
GROUP BY insurance
