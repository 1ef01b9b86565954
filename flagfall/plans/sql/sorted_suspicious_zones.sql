-- Where suspicious trips start, worst zone first.
SELECT pulocationid, count(*) AS fraud_count, avg(rint(100 * fare_amount)) / 100 AS avg_fraud_fare
FROM taxi_trips
WHERE fare_amount > :fraud_fare
    AND trip_distance < :fraud_distance
    AND (passenger_count > 0 OR :flag_empty_cabs)
GROUP BY pulocationid
ORDER BY fraud_count DESC, pulocationid
