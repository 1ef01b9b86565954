-- The busiest zones among those with both pickups and drop-offs.
SELECT *, pickup_count + dropoff_count AS total_activity
FROM (SELECT pulocationid, sum(trips) FROM zone_totals GROUP BY ALL)
    AS departures(zone_id, pickup_count)
JOIN (SELECT dolocationid, trips FROM zone_dropoffs)
    AS arrivals(zone_id, dropoff_count)
USING (zone_id)
ORDER BY total_activity DESC, zone_id
LIMIT :top
