WITH placed AS (
    SELECT CASE WHEN eventtype = 'discharge' OR outtime <= charttime THEN NULL ELSE careunit END AS careunit,
           itemid, epoch(storetime - charttime) / 3600 AS wait
    FROM labevents LEFT JOIN transfers ON labevents.hadm_id = transfers.hadm_id AND intime <= charttime
    QUALIFY row_number() OVER (PARTITION BY labevent_id ORDER BY intime DESC, transfer_id DESC) = 1
)
SELECT careunit, itemid, count(*) AS results, count(*) FILTER (wait IS NULL) AS untimed_results,
       count(*) FILTER (wait < 0) AS reversed_results,
       quantile_cont(wait, 0.5) FILTER (wait >= 0) AS median_hours,
       quantile_cont(wait, 0.9) FILTER (wait >= 0) AS p90_hours
FROM placed GROUP BY careunit, itemid
