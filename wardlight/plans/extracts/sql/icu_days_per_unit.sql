SELECT first_careunit, coalesce(sum(los) FILTER (NOT isnan(los)), 0) AS total_icu_los_days FROM icustays GROUP BY ALL
