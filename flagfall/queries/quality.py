"""Data quality checks for a delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, TimestampNTZType

from flagfall.operators import billing, drift, quality, refunds, repeats
from flagfall.plans.audits import curate_month, validate_delivery
from flagfall.queries.folder import DELIVERY_MONTH, table_path, load_trips
from flagfall.queries.sql_terms import PICKUP_DATE, REVENUE, DURATION_SECONDS
from flagfall.schema import CHARGE_COLUMNS, RIDE_KEYS, TRIP_SCHEMA
from flagfall.storage.scratch import create_scratch_path

TRIP_TABLE_SIZE_SQL = """
    SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE trips))::INT AS column_count
    FROM trips
"""


def trip_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the trip table."""
    return quality.table_size(load_trips(spark, data_dir))


TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT
        '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        count(DISTINCT {field.name}) AS distinct_count,
        min(number) AS min_number, max(number) AS max_number,
        min(time) AS min_time, max(time) AS max_time
    FROM (
        SELECT
            {field.name},
            {field.name if isinstance(field.dataType, NumericType) else "NULL"}::DOUBLE number,
            {field.name if field.dataType == TimestampNTZType() else "NULL"}::TIMESTAMP AS time
        FROM trips
    )
    """ for field in TRIP_SCHEMA)


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each trip column: null count, distinct count, minimum and maximum."""
    return quality.column_profile(load_trips(spark, data_dir))


VALIDATE_TRIPS_SQL = f"""
    SELECT
        vendorid,
        CASE
            WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                OR trip_distance + fare_amount + total_amount IS NULL THEN 'missing_value'
            WHEN {PICKUP_DATE} NOT BETWEEN '2024-01-01' AND '2024-01-31' THEN 'outside_month'
            WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'bad_duration'
            WHEN fare_amount <= 0 THEN 'bad_fare'
            WHEN trip_distance <= 0 THEN 'bad_distance'
            WHEN origin.locationid IS NULL OR target.locationid IS NULL THEN 'unknown_zone'
            ELSE 'valid'
        END AS verdict,
        count(*) AS trip_count, {REVENUE} AS revenue
    FROM trips
    LEFT JOIN zones AS origin ON pulocationid = origin.locationid
    LEFT JOIN zones AS target ON dolocationid = target.locationid
    GROUP BY ALL
"""


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate valid from invalid trips and count validation results per vendor."""
    input_paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    return validate_delivery(
        spark, *input_paths, create_scratch_path(spark, "validated"), DELIVERY_MONTH
    )


CURATED_TRIPS_SQL = f"""
    WITH records AS (FROM trips UNION FROM next_trips)
    SELECT
        records.*, {PICKUP_DATE} AS pickup_date,
        origin.zone AS pickup_zone, origin.borough AS pickup_borough,
        target.zone AS dropoff_zone, target.borough AS dropoff_borough
    FROM records
    ANTI JOIN (SELECT * REPLACE (-total_amount AS total_amount) FROM records)
        USING ({", ".join(RIDE_KEYS)}, total_amount)
    JOIN zones AS origin ON pulocationid = origin.locationid
    JOIN zones AS target ON dolocationid = target.locationid
    WHERE {PICKUP_DATE} BETWEEN '2024-01-01' AND '2024-01-31'
        AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
"""


def curate_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's valid, unrefunded, deduplicated trips from both deliveries, with zone names."""
    delivery_paths = [table_path(data_dir, name) for name in ("trips", "next_trips")]
    output = create_scratch_path(spark, "curated")
    return curate_month(
        spark, delivery_paths, table_path(data_dir, "zones"), output, DELIVERY_MONTH
    )


REPEATED_TRIPS_SQL = (
    "SELECT *, count(*) AS copies FROM trips GROUP BY ALL HAVING copies > 1"
)


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records, which inflate trip counts and revenue."""
    return repeats.repeated_rows(load_trips(spark, data_dir))


REFUND_MATCHING_SQL = f"""
    WITH entries AS (
        SELECT *, row_number() OVER (PARTITION BY {", ".join(RIDE_KEYS)}, total_amount) AS copy
        FROM trips
        WHERE total_amount <> 0
    ), refunds AS (
        SELECT {", ".join(RIDE_KEYS)}, copy, -total_amount AS total_amount, true AS cancels
        FROM entries
        WHERE entries.total_amount < 0
    )
    SELECT
        pulocationid,
        count(*) FILTER (total_amount > 0) AS charge_count,
        count(*) FILTER (total_amount < 0) AS refund_count,
        count(cancels) AS matched_count,
        refund_count - matched_count AS orphan_count,
        sum(if(cancels, total_amount, 0)::DECIMAL(18, 2))::DOUBLE AS cancelled_amount
    FROM entries LEFT JOIN refunds USING ({", ".join(RIDE_KEYS)}, copy, total_amount)
    GROUP BY pulocationid
"""


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to charges and report cancelled amounts and unmatched refunds per pickup zone."""
    return refunds.refund_matching(load_trips(spark, data_dir))


_ITEMISED_TOTAL = " + ".join(
    f"coalesce({column}, 0)::DECIMAL(18, 2)" for column in CHARGE_COLUMNS
)
CHARGE_RECONCILIATION_SQL = f"""
    SELECT
        vendorid, payment_type, count(*) AS trip_count,
        count(*) FILTER (excess <> 0) AS mismatch_count,
        sum(greatest(excess, 0))::DOUBLE AS overcharged,
        sum(greatest(-excess, 0))::DOUBLE AS undercharged
    FROM (SELECT *, total_amount::DECIMAL(18, 2) - ({_ITEMISED_TOTAL}) AS excess FROM trips)
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
"""


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against itemised charges per vendor and payment type."""
    return billing.charge_reconciliation(load_trips(spark, data_dir))


NET_REVENUE_BRIDGE_SQL = """
    WITH entries AS (
        SELECT pulocationid, total_amount::DECIMAL(18, 2) AS every_copy, 0 AS once FROM trips
        UNION ALL
        SELECT pulocationid, 0, total_amount::DECIMAL(18, 2) FROM (SELECT DISTINCT * FROM trips)
    )
    SELECT
        pulocationid,
        sum(every_copy)::DOUBLE AS reported, sum(every_copy - once)::DOUBLE AS repeated,
        sum(greatest(once, 0))::DOUBLE AS charged, sum(greatest(-once, 0))::DOUBLE AS refunded,
        sum(once)::DOUBLE AS net_revenue
    FROM entries
    WHERE every_copy + once IS NOT NULL
    GROUP BY ALL
"""


def net_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each pickup zone's reported revenue to its net revenue after deduplication."""
    return billing.net_revenue_bridge(load_trips(spark, data_dir))


def _bucket_sql(value: str, top: int, bands: int) -> str:
    bucket_expr = f"floor({bands} * ({value}) / {top})::BIGINT"
    return f"CASE WHEN {value} < 0 THEN -1 WHEN {value} >= {top} THEN {bands} ELSE {bucket_expr} END"


DELIVERY_DRIFT_SQL = f"""
    WITH banded AS (
        SELECT
            is_next, vendorid AS vendor, ratecodeid AS tariff, payment_type,
            passenger_count AS passengers, pulocationid AS pickup_zone,
            hour(tpep_pickup_datetime) AS pickup_hour,
            {_bucket_sql("trip_distance", 20, 20)} AS distance,
            {_bucket_sql(DURATION_SECONDS, 3600, 12)} AS duration,
            {_bucket_sql("fare_amount", 100, 20)} AS fare,
            {_bucket_sql("if(fare_amount > 0, 100 * tip_amount / fare_amount, NULL)", 40, 8)} AS tip_pct
        FROM (SELECT *, false AS is_next FROM trips UNION ALL SELECT *, true FROM next_trips)
    ), bands AS (
        SELECT
            measure,
            count(*) FILTER (NOT is_next) + 0.5 AS earlier,
            count(*) FILTER (is_next) + 0.5 AS later,
            earlier / sum(earlier) OVER (PARTITION BY measure) AS p,
            later / sum(later) OVER (PARTITION BY measure) AS q
        FROM banded UNPIVOT INCLUDE NULLS (band FOR measure IN (COLUMNS(* EXCLUDE is_next)))
        GROUP BY measure, band
    )
    SELECT
        measure, count(*) AS band_count, sum(abs(q - p)) / 2 AS moved_share,
        sum((q - p) * ln(q / p)) AS stability_index,
        if(stability_index < 0.1, 'none', if(stability_index < 0.25, 'moderate', 'major')) AS drift
    FROM bands
    GROUP BY measure
"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the current delivery and the next."""
    return drift.delivery_drift(
        load_trips(spark, data_dir), load_trips(spark, data_dir, "next_trips")
    )
