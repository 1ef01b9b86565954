-- The first pickup dates, each with the mean count of the three present dates either side.
SELECT pickup_date AS trip_date, trips AS daily_trips, avg(trips) OVER centred AS moving_avg
FROM day_totals
WINDOW centred AS (ORDER BY pickup_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
ORDER BY trip_date
LIMIT :top
