-- The number of expensive trips.
SELECT count(*) AS trip_count
FROM taxi_trips
WHERE fare_amount > :min_fare
