-- uses: hospital_stays
SELECT midnight::DATE AS day,
       count(*) FILTER (began::DATE = midnight) AS admissions, count(*) FILTER (ended::DATE = midnight) AS discharges,
       count(*) FILTER (ended::DATE > midnight) AS midnight_census,
       coalesce(sum(epoch(least(ended, midnight + INTERVAL 1 DAY) - greatest(began, midnight)))
                FILTER (hadm_id IS NOT NULL), 0) / 86400 AS bed_days
FROM (SELECT unnest(generate_series(min(began)::DATE, max(ended)::DATE, INTERVAL 1 DAY)) AS midnight FROM hospital_stays)
LEFT JOIN hospital_stays ON midnight BETWEEN began::DATE AND ended::DATE
GROUP BY midnight
