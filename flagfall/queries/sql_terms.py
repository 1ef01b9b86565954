"""DuckDB SQL fragments shared by the reference queries."""

SUSPICIOUS = "fare_amount > 50 AND trip_distance < 1 AND passenger_count > 0"
HAS_ROUTE = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
PICKUP_DATE = "tpep_pickup_datetime::DATE"
REVENUE = "sum(total_amount::DECIMAL(18, 2))::DOUBLE"
TOTAL_FARE = "sum(fare_amount::DECIMAL(18, 2))::DOUBLE"
TIP_PCT = "avg(100 * tip_amount / fare_amount) FILTER (fare_amount > 0)"
DURATION_SECONDS = (
    "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000"
)
TRIPS_WITH_ZONES = "trips LEFT JOIN zones ON pulocationid = locationid"
FIRST_LINE = "(SELECT line FROM trip_lines ORDER BY file_name, line_no LIMIT 1)"


def parse_integer_sql(field: str) -> str:
    """Build SQL that parses a text field as an integer, or null if invalid."""
    return f"if(regexp_full_match({field}, ' *[+-]?[0-9]+ *'), try_cast({field} AS BIGINT), NULL)"


def parse_number_sql(field: str) -> str:
    """Build SQL that parses a text field as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({field} AS DOUBLE)"
    return f"if(regexp_full_match({field}, '{pattern}') AND isfinite({value}), {value}, NULL)"


# Every trip line with its parsed fields and rejection reason (null for valid lines).
INSPECTED_LINES = f"""(
    SELECT
        file_name, line_no, line,
        {parse_number_sql("f[11]")} AS fare,
        {parse_number_sql("f[5]")} AS distance,
        if(f[4] = '', 0, {parse_integer_sql("f[4]")}) AS passenger,
        if(f[8] = '', 0, {parse_integer_sql("f[8]")}) AS zone,
        if(f[10] = '', 0, {parse_integer_sql("f[10]")}) AS payment,
        {parse_number_sql("f[14]")} AS tip,
        {parse_number_sql("f[17]")} AS total,
        left(f[2], 10) AS date,
        CASE
            WHEN line = {FIRST_LINE} THEN 'header'
            WHEN len(f) < 17 THEN 'too_few_fields'
            WHEN passenger IS NULL OR zone IS NULL OR payment IS NULL THEN 'bad_integer'
            WHEN fare IS NULL OR distance IS NULL OR tip IS NULL OR total IS NULL THEN 'bad_number'
        END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM trip_lines)
)"""
RECORDS = f"""(
    SELECT fare, distance, passenger, zone, payment, tip, total, date
    FROM {INSPECTED_LINES}
    WHERE reason IS NULL
)"""
RECORD_REVENUE = "sum(total::DECIMAL(38, 9))::DOUBLE"
ZONE_NAMES = r"""(
    SELECT
        f[1]::BIGINT AS locationid,
        arg_max(regexp_replace(f[3], '^"(.*)"$', '\1'), line_no) AS zone
    FROM (SELECT *, string_split(line, ',') AS f FROM zone_lines)
    WHERE NOT contains(line, 'LocationID')
    GROUP BY ALL
)"""


def csv_fields_sql(line: str) -> str:
    """Build SQL that splits a CSV line into a list of unquoted fields, with null for empty ones."""
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    unquoted_field = (
        r"""nullif(replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"'), '')"""
    )
    return f"[{unquoted_field} FOR field IN {fields}]"


# Each line of the zone lookup CSV, with its fields parsed by position.
ZONE_CSV_LINES = f"""(
    SELECT
        line_no, line, {parse_integer_sql("f[1]")} AS locationid,
        f[2] AS borough, f[3] AS zone, f[4] AS service_zone
    FROM (SELECT *, {csv_fields_sql("line")} AS f FROM zone_lines)
)"""
# Deduplicate by location ID, keeping the last line.
ZONE_EDITION = f"""(
    SELECT * EXCLUDE (line_no, line)
    FROM {ZONE_CSV_LINES}
    WHERE locationid IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
)"""
