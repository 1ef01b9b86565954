-- Trips per pickup date, averaged over the three present dates either side.
SELECT trip_date, count(*) AS daily_trips, avg(count(*)) OVER centred AS moving_avg
FROM (SELECT pickup_date AS trip_date FROM taxi_partitioned)
GROUP BY trip_date
WINDOW centred AS (ORDER BY trip_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
