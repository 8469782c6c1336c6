SELECT itemid, lag(charttime) OVER (PARTITION BY itemid ORDER BY charttime) AS gap_start, charttime AS gap_end,
       epoch(gap_end - gap_start) / 3600 AS gap_hours
FROM labevents WHERE itemid IS NOT NULL AND charttime IS NOT NULL AND isfinite(valuenum)
QUALIFY gap_end > gap_start + INTERVAL 72 HOURS
