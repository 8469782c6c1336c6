-- uses: admission_outcomes
SELECT insurance, round_even(avg(round(los_days * 100)::BIGINT), 0) / 100 AS average_los_days
FROM admission_outcomes GROUP BY insurance
