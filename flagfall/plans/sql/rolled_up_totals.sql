-- The totals summed over days and over zones, as no question needs both.
SELECT
    pulocationid,
    payment_type,
    pickup_date,
    dolocationid,
    is_dropoff,
    grouping(pickup_date) = 0 AS is_day,
    sum(trips) AS trips,
    sum(suspicious_trips) AS suspicious_trips,
    sum(totals) AS totals,
    sum(total_cents) AS total_cents,
    sum(fares) AS fares,
    sum(fare_cents) AS fare_cents,
    max(highest_fare) AS highest_fare,
    min(lowest_fare) AS lowest_fare,
    sum(tip_pcts) AS tip_pcts,
    sum(tip_pct_sum) AS tip_pct_sum
FROM all_totals
GROUP BY is_dropoff, GROUPING SETS ((pulocationid, payment_type, dolocationid), (pickup_date))
HAVING NOT (is_dropoff AND is_day)
