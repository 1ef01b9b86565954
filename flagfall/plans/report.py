"""Output layout shared by all editions of the ten-question report.

Each question's table is saved under `<output>/questions/<name>`. `<output>/report` combines them
into one long-format table with the columns `section`, `pos`, `label` and `amount`.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.operators.revenue import ZONE_PAYMENT_KEYS
from flagfall.plans.steps import save_tables
from flagfall.sources.parquet import save_table
from flagfall.tuning import collect_as_local_relation

REPORT_DAYS = (date(2024, 1, 1), date(2024, 1, 15))

_PREVIEW_TABLE = "suspicious_preview"
# Single-metric sections: question -> {section: source column}.
_METRIC_COLUMNS = {
    "size": {"rows": "row_count", "columns": "column_count"},
    "suspicious": {"suspicious": "fraud_count"},
    "fares": {
        "total_fare": "total_fare",
        "avg_fare": "avg_fare",
        "max_fare": "max_fare",
        "min_fare": "min_fare",
        "fare_count": "trip_count",
    },
    "tip_mean": {"tip_mean": "overall_avg"},
    "expensive": {"over_20": "trip_count", "over_20_long": "long_trip_count"},
}


def save_report(
    spark: SparkSession,
    questions: Mapping[str, DataFrame],
    output: str,
    revenue_keys: Sequence[str],
    revenue_label: Sequence[str] | None = None,
) -> DataFrame:
    """Save each question's table, build the report from them, and return the saved report.

    The editions rank revenue at different grains. `revenue_keys` are the tie-breakers for that
    ranking, and also label its rows unless `revenue_label` is given.
    """
    if _PREVIEW_TABLE in questions:
        # Writing a LIMIT query reads every input split; collecting it stops at the limit.
        questions = {
            **questions,
            _PREVIEW_TABLE: collect_as_local_relation(
                questions[_PREVIEW_TABLE]
            ).coalesce(1),
        }
    tables = save_tables(spark, questions, f"{output}/questions")
    sections = [
        *(
            _build_metric_sections(tables[question], columns)
            for question, columns in _METRIC_COLUMNS.items()
        ),
        _build_day_count_sections(tables["days"]),
        _listing("pickups", tables["pickups"], "trip_count", ["pulocationid"]),
        _listing("tips", tables["tips"], "tip_pct", ["pulocationid"]),
        _listing("activity", tables["activity"], "total_activity", ["zone_id"]),
        _listing("revenue", tables["revenue"], "revenue", revenue_keys, revenue_label),
        _listing("zone_payment", tables["zone_payment"], "revenue", ZONE_PAYMENT_KEYS),
        _listing(
            "moving_avg",
            tables["moving_avg"],
            "moving_avg",
            ["trip_date"],
            by_amount=False,
        ),
    ]
    return save_table(reduce(DataFrame.union, sections).coalesce(1), f"{output}/report")


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report saved under `output`."""
    return spark.read.parquet(f"{output}/report")


def _build_metric_sections(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Unpivot a single-row DataFrame into sections, skipping columns this edition lacks."""
    entries = (
        F.struct(*_report_row_columns(F.lit(section), column))
        for section, column in columns.items()
        if column in df.columns
    )
    return df.select(F.inline(F.array(*entries)))


def _build_day_count_sections(df: DataFrame) -> DataFrame:
    """Build one trip count section per day, with a name such as `jan_15`."""
    return df.select(
        *_report_row_columns(
            F.lower(F.date_format("pickup_date", "MMM_dd")), "trip_count"
        )
    )


def _listing(
    section: str,
    df: DataFrame,
    amount_col: str,
    keys: Sequence[str],
    label_cols: Sequence[str] | None = None,
    by_amount: bool = True,
) -> DataFrame:
    """Build a report section by numbering the rows of a small top-N result."""
    window = (
        Window.orderBy(F.desc(amount_col), *keys)
        if by_amount
        else Window.orderBy(*keys)
    )
    label_parts = F.array(*(F.col(name).cast("string") for name in label_cols or keys))
    columns = _report_row_columns(
        F.lit(section),
        amount_col,
        F.row_number().over(window),
        F.array_join(label_parts, "|", ""),
    )
    return df.coalesce(1).select(*columns)


def _report_row_columns(
    section: Column, amount_col: str, pos: Column | int = 1, label: Column | str = ""
) -> list[Column]:
    return [
        section.alias("section"),
        F.lit(pos).alias("pos"),
        F.lit(label).alias("label"),
        F.col(amount_col).cast("double").alias("amount"),
    ]
