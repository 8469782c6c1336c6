-- uses: distinct_admissions, judged_results
SELECT itemid, count(*) FILTER (flagged) AS abnormal_admissions, count(*) FILTER (flagged AND died) AS abnormal_deaths,
       count(*) FILTER (NOT flagged) AS other_admissions, count(*) FILTER (NOT flagged AND died) AS other_deaths,
       CASE WHEN abnormal_admissions > 0 AND other_deaths > 0
            THEN (abnormal_deaths / abnormal_admissions) / (other_deaths / other_admissions) END AS risk_ratio
FROM (SELECT itemid, hadm_id, died, bool_or(is_abnormal) AS flagged
      FROM judged_results JOIN distinct_admissions USING (hadm_id) WHERE itemid IS NOT NULL GROUP BY ALL)
GROUP BY itemid
