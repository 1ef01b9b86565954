-- Some trips with a high fare for a very short ride with passengers. The scan stops early.
SELECT vendorid, tpep_pickup_datetime, fare_amount, trip_distance, passenger_count
FROM taxi_trips
WHERE fare_amount > :fraud_fare
    AND trip_distance < :fraud_distance
    AND (passenger_count > 0 OR :flag_empty_cabs)
LIMIT :top
