-- The pairs of pickup zone and payment type that earn the most. avg_fare is the mean total.
SELECT
    pulocationid,
    payment_type,
    sum(total_cents) / 100 AS revenue,
    sum(trips) AS trip_count,
    try_divide(revenue, sum(totals)) AS avg_fare
FROM zone_totals
GROUP BY pulocationid, payment_type
ORDER BY revenue DESC, pulocationid, payment_type
LIMIT :top
