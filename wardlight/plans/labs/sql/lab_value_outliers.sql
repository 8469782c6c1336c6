-- uses: judged_results
WITH results AS (SELECT DISTINCT * FROM judged_results WHERE itemid IS NOT NULL AND finite_value IS NOT NULL),
quartiles AS (
    SELECT itemid, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(len(sorted) + 1) // 2] AS q2,
           sorted[(3 * len(sorted) + 3) // 4] AS q3
    FROM (SELECT itemid, list(finite_value ORDER BY finite_value) AS sorted FROM results GROUP BY itemid))
SELECT itemid, count(*) AS numeric_results, min(finite_value) AS min_value, q1, q2, q3, max(finite_value) AS max_value,
       count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers,
       count(*) FILTER ((low OR high) AND NOT is_abnormal) AS unflagged_outliers
FROM (SELECT *, finite_value < q1 - 3 * (q3 - q1) AS low, finite_value > q3 + 3 * (q3 - q1) AS high
      FROM results JOIN quartiles USING (itemid))
GROUP BY itemid, q1, q2, q3
