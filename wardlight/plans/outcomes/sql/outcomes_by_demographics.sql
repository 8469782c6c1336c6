-- uses: admissions_summary
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(gender) = 0, 'gender', NULL), if(grouping(age_band) = 0, 'age_band', NULL),
           if(grouping(insurance) = 0, 'insurance', NULL), if(grouping(race) = 0, 'race', NULL)), ''), 'all') AS grouped_by,
       gender, age_band, insurance, race, count(DISTINCT hadm_id) AS admissions,
       sum(mortality_flag)::BIGINT AS hospital_death_admissions, sum(long_los_flag)::BIGINT AS long_los_admissions,
       sum(icu_flag)::BIGINT AS icu_admissions, median(los_days) AS median_los_days,
       if(admissions = 0, 0, 100 * hospital_death_admissions / admissions) AS mortality_rate_pct
FROM (SELECT *, CASE WHEN anchor_age >= 80 THEN '80_plus' WHEN anchor_age >= 65 THEN '65_79'
                     WHEN anchor_age >= 45 THEN '45_64' WHEN anchor_age < 45 THEN 'under_45' END AS age_band
      FROM admissions_summary)
GROUP BY CUBE (gender, age_band, insurance, race) HAVING count(*) > 0
