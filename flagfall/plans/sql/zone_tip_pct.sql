-- The mean tip percentage per pickup zone, over the positive fares.
SELECT
    pulocationid,
    try_divide(sum(tip_pct_sum), sum(tip_pcts)) AS tip_pct,
    sum(fares) AS trip_count
FROM zone_totals
WHERE fares > 0
GROUP BY pulocationid
