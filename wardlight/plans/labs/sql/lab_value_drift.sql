-- uses: judged_results
WITH monthly AS (
    SELECT itemid, date_trunc('month', charttime)::DATE AS month, count(*) AS results,
           count(finite_value) AS numeric_results, 100 * (results - numeric_results) / results AS missing_pct,
           (quantile_disc(finite_value, 0.5) - quantile_disc(-finite_value, 0.5)) / 2 AS median_value
    FROM (SELECT DISTINCT * FROM judged_results WHERE itemid IS NOT NULL AND charttime IS NOT NULL)
    GROUP BY itemid, month)
SELECT m.*, p.median_value AS previous_median,
       coalesce(m.numeric_results >= 30 AND p.numeric_results >= 30
                AND abs(m.median_value - p.median_value) > abs(p.median_value) / 2, false) AS shifted
FROM monthly m LEFT JOIN monthly p ON p.itemid = m.itemid AND p.month + INTERVAL 1 MONTH = m.month
