-- The places that earn the most. Ids merge if they share both name and borough.
SELECT zone, borough, sum(total_cents) / 100 AS revenue
FROM zone_totals LEFT JOIN zone_lookup ON pulocationid = locationid
GROUP BY zone, borough
ORDER BY revenue DESC, zone, borough
LIMIT :top
