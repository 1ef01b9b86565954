-- The busiest pickup zones.
SELECT pulocationid, sum(trips) AS trip_count
FROM zone_totals
GROUP BY pulocationid
ORDER BY trip_count DESC, pulocationid
LIMIT :top
