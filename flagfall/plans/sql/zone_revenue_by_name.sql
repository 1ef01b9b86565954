-- Revenue per zone name, across boroughs. Summing per id first leaves one row per zone to join.
WITH takings AS (
    SELECT pulocationid AS locationid, sum(rint(100 * total_amount)) AS cents
    FROM taxi_trips
    GROUP BY pulocationid
)
SELECT zone, sum(cents) / 100 AS revenue
FROM takings LEFT JOIN zone_lookup USING (locationid)
GROUP BY zone
