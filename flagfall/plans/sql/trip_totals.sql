-- Additive figures from which most questions can be answered. Whole cents add up exactly.
SELECT
    pulocationid,
    payment_type,
    pickup_date,
    dolocationid,
    grouping(dolocationid) = 0 AS is_dropoff,
    count(*) AS trips,
    count_if(suspicious) AS suspicious_trips,
    count(total_amount) AS totals,
    sum(rint(100 * total_amount)) AS total_cents,
    count(fare) AS fares,
    sum(rint(100 * fare)) AS fare_cents,
    max(fare) AS highest_fare,
    min(fare) AS lowest_fare,
    count(tip_pct) AS tip_pcts,
    sum(tip_pct) AS tip_pct_sum
FROM (
    SELECT
        *,
        fare_amount > :fraud_fare
            AND trip_distance < :fraud_distance
            AND (passenger_count > 0 OR :flag_empty_cabs) AS suspicious,
        CASE WHEN fare_amount > 0 THEN fare_amount END AS fare,
        100 * tip_amount / fare AS tip_pct
    FROM taxi_partitioned
)
GROUP BY GROUPING SETS ((pulocationid, payment_type, pickup_date), (dolocationid))
