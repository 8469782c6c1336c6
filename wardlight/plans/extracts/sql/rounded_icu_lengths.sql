SELECT stay_id, if(isnan(los), NULL, los) AS days, if(isinf(days), days, round_even(days * 100, 0) / 100) AS scaled,
       printf('%.2f', days)::DOUBLE AS exact,
       coalesce(round(try_cast(printf('%.15g', days) AS DECIMAL(38, 18)), 2)::DOUBLE, days) AS "decimal"
FROM icustays
