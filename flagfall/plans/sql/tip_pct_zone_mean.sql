-- The tip percentage of the average zone.
SELECT avg(tip_pct) AS overall_avg
FROM zone_tips
