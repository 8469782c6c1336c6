SELECT dimension, value, count(DISTINCT hadm_id) AS admissions
FROM admissions UNPIVOT INCLUDE NULLS (value FOR dimension IN (admission_type, race, insurance))
GROUP BY ALL
