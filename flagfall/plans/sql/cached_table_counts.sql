-- The cached expensive trips, and the long ones among them.
SELECT count(*) AS trip_count, count_if(trip_distance > :min_distance) AS long_trip_count
FROM IDENTIFIER(:cache)
