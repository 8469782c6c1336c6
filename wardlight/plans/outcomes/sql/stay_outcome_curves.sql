-- uses: timed_admissions, distinct_admissions
WITH stays AS (
    SELECT *, if(is_open, (SELECT max(greatest(admittime, dischtime)) FROM timed_admissions), ended) AS last_seen
    FROM distinct_admissions
    JOIN (SELECT hadm_id, count(dischtime) = 0 AS is_open FROM admissions GROUP BY hadm_id) USING (hadm_id)
), days AS (
    SELECT admission_type, floor(epoch(last_seen - began) / 86400)::INT AS stay_day,
           (sum(count(*)) OVER (PARTITION BY admission_type ORDER BY stay_day DESC))::BIGINT AS at_risk,
           count(*) FILTER (died AND NOT is_open) AS deaths,
           count(*) FILTER (NOT died AND NOT is_open) AS live_discharges,
           count(*) FILTER (is_open) AS censored
    FROM stays WHERE began <= last_seen GROUP BY admission_type, stay_day
), staying AS (
    SELECT *, product(1 - (deaths + live_discharges) / at_risk) OVER by_day AS still_in_share,
           coalesce(product(1 - (deaths + live_discharges) / at_risk)
                    OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS share_before
    FROM days WINDOW by_day AS (PARTITION BY admission_type ORDER BY stay_day)
)
SELECT * EXCLUDE (share_before), sum(deaths / at_risk * share_before) OVER so_far AS died_share,
       sum(live_discharges / at_risk * share_before) OVER so_far AS discharged_share
FROM staying WINDOW so_far AS (PARTITION BY admission_type ORDER BY stay_day)
