-- The number of suspicious trips.
SELECT zeroifnull(sum(suspicious_trips)) AS fraud_count
FROM zone_totals
