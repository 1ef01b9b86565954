-- The mean fare per payment type, with zero and negative fares included.
SELECT payment_type, avg(rint(100 * fare_amount)) / 100 AS avg_fare
FROM taxi_trips
GROUP BY payment_type
