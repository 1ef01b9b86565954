"""Physical query plans for each question in the main report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.literals import create_literal_df
from flagfall.functions.rules import STRICT_RULE
from flagfall.functions.times import pickup_date
from flagfall.operators.fares import avg_fare_by_payment
from flagfall.operators.totals import TripTotals
from flagfall.plans.report import save_report
from flagfall.plans.trip_report import REVENUE_KEYS, main_questions
from flagfall.plans.views import register_views, run_statement
from flagfall.sources.parquet import read_trips, save_table


def explain_report(
    spark: SparkSession, trips_path: str, zones_path: str, output: str
) -> DataFrame:
    """Run the main report and save the physical plan of each question in `<output>/plans`.

    Most questions read aggregates from one shared scan of the trips, whose plan is `totals`.
    `avg_fare_api` and `avg_fare_sql` show the same aggregation in the DataFrame API and in SQL.
    Each row holds the `plan`, its `steps`, counts of `scans` and `shuffles`, its `joins`, the
    pushed-down filters and the columns read.
    """
    with main_questions(spark, trips_path, zones_path, output) as questions:
        trips = read_trips(spark, trips_path)
        register_views(trips)
        queries = {
            "totals": TripTotals.plan(trips, pickup_date(), STRICT_RULE),
            **questions,
            "avg_fare_api": avg_fare_by_payment(trips),
            "avg_fare_sql": run_statement(spark, "avg_fare_by_payment"),
        }
        rows = [
            {"question": name, "plan": _explain_plan(df)}
            for name, df in queries.items()
        ]
        save_report(spark, questions, output, REVENUE_KEYS)

    def extract_matches(pattern: str) -> Column:
        return F.regexp_extract_all("plan", F.lit(f"(?m)^{pattern}"))

    plans = create_literal_df(spark, rows, "question string, plan string").select(
        "question",
        F.array_join(extract_matches(r"\(\d+\) (\w+)"), " > ").alias("steps"),
        F.size(extract_matches(r"\(\d+\) (Scan) ")).alias("scans"),
        F.size(extract_matches(r"\(\d+\) (Exchange)")).alias("shuffles"),
        F.array_join(extract_matches(r"\(\d+\) (\w+Join)"), ", ").alias("joins"),
        F.array_join(extract_matches(r"PushedFilters: \[(.*)\]"), "; ").alias(
            "pushed_filters"
        ),
        F.array_join(extract_matches(r"ReadSchema: struct<(.*)>"), "; ").alias(
            "columns_read"
        ),
        "plan",
    )
    return save_table(plans, f"{output}/plans")


def _explain_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM {it}", it=df).first()[0]
