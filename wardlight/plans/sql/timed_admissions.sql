SELECT * REPLACE (
    CASE WHEN strftime(try_cast(admittime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = admittime
          AND length(admittime) = 19 AND admittime >= '0001' THEN try_cast(admittime AS TIMESTAMP) END AS admittime,
    CASE WHEN strftime(try_cast(dischtime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = dischtime
          AND length(dischtime) = 19 AND dischtime >= '0001' THEN try_cast(dischtime AS TIMESTAMP) END AS dischtime)
FROM admissions
