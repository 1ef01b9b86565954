-- The trips of one day.
SELECT :day AS pickup_date, zeroifnull(sum(trips)) AS trip_count
FROM day_totals
WHERE pickup_date = :day
