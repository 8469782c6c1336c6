WITH results AS (
    SELECT DISTINCT labevent_id, itemid, valuenum + 0.0 AS value, coalesce(lower(flag) = 'abnormal', false) AS flagged
    FROM labevents WHERE itemid IS NOT NULL AND isfinite(valuenum)
), counts AS (
    SELECT itemid, value, count(*) FILTER (flagged) AS bad, count(*) FILTER (NOT flagged) AS good FROM results GROUP BY ALL
), running AS (
    SELECT *, sum(bad) OVER by_value AS bad_so_far, sum(good) OVER by_value AS good_so_far,
           sum(good) OVER item AS all_good, sum(good + bad) OVER item AS all_results
    FROM counts WINDOW item AS (PARTITION BY itemid), by_value AS (PARTITION BY itemid ORDER BY value)
), ranges AS (
    SELECT itemid, low.all_results::BIGINT AS results, low.value AS range_low, high.value AS range_high,
           (high.bad_so_far - low.bad_so_far + low.bad)::BIGINT AS flagged_inside,
           (low.all_good - high.good_so_far + low.good_so_far - low.good)::BIGINT AS unflagged_outside
    FROM running low JOIN running high USING (itemid)
    WHERE low.value <= high.value AND low.all_good > 0
)
SELECT *, 100 * (results - flagged_inside - unflagged_outside) / results AS agreement_pct
FROM ranges
QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY flagged_inside + unflagged_outside, range_low, range_high) = 1
