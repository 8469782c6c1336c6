-- uses: upsert_admissions
SELECT admission_type, count(*) AS admission_rows,
       coalesce(sum(hospital_expire_flag), 0)::BIGINT AS hospital_death_admissions,
       count(*) FILTER (began::TEXT = admittime AND ended::TEXT = dischtime AND length(admittime || dischtime) = 38
                        AND ended >= began + INTERVAL 7 DAYS) AS long_los_admissions
FROM (SELECT *, try_cast(admittime AS TIMESTAMP) AS began, try_cast(dischtime AS TIMESTAMP) AS ended FROM upsert_admissions)
GROUP BY admission_type
