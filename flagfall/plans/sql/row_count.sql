-- The number of trips.
SELECT zeroifnull(sum(trips)) AS row_count
FROM zone_totals
