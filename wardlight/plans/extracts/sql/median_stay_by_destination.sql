-- uses: admission_outcomes
SELECT discharge_location, median(los_days) AS median_los_days FROM admission_outcomes GROUP BY discharge_location
