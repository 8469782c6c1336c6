-- uses: admissions_summary
WITH monthly AS (
    SELECT admission_type, date_trunc('month', admittime)::DATE AS month, count(DISTINCT hadm_id) AS admissions,
           sum(mortality_flag)::BIGINT AS hospital_death_admissions, sum(long_los_flag)::BIGINT AS long_los_admissions,
           sum(icu_flag)::BIGINT AS icu_admissions, median(los_days) AS median_los_days
    FROM admissions_summary WHERE admittime IS NOT NULL GROUP BY ALL)
SELECT m.*, (m.admissions - coalesce(month_before, 0))::BIGINT AS admissions_change,
       if(admitted = 0, 0, 100 * deaths / admitted) AS trailing_mortality_pct
FROM monthly m,
     (SELECT sum(t.admissions) AS admitted, sum(t.hospital_death_admissions) AS deaths,
             sum(t.admissions) FILTER (age = 1) AS month_before
      FROM (SELECT *, date_diff('month', month, m.month) AS age FROM monthly
            WHERE admission_type IS NOT DISTINCT FROM m.admission_type) t
      WHERE age BETWEEN 0 AND 11)
