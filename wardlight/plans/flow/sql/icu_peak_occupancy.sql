-- uses: distinct_icu_stays
WITH pieces AS (
    SELECT careunit, midnight::DATE AS day, greatest(intime, midnight) AS since,
           least(outtime, midnight + INTERVAL 1 DAY) AS until
    FROM (SELECT *, unnest(generate_series(intime::DATE, outtime::DATE, INTERVAL 1 DAY)) AS midnight
          FROM distinct_icu_stays WHERE intime < outtime)
    WHERE since < until)
SELECT careunit, day, count(*) AS stays, max(present) AS peak_occupancy, sum(epoch(until - since)) / 3600 AS bed_hours
FROM (SELECT *, (SELECT count(*) FROM pieces o WHERE o.careunit IS NOT DISTINCT FROM p.careunit AND o.day = p.day
                 AND o.since <= p.since AND p.since < o.until) AS present
      FROM pieces p)
GROUP BY careunit, day
