-- Five figures over the positive fares.
SELECT
    sum(fare_cents) / 100 AS total_fare,
    try_divide(total_fare, sum(fares)) AS avg_fare,
    zeroifnull(sum(fares)) AS trip_count,
    max(highest_fare) AS max_fare,
    min(lowest_fare) AS min_fare
FROM zone_totals
