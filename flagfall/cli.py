"""Run a batch job, a streaming job or a single query from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flagfall.errors import InputError
from flagfall.plans import (
    all_reports,
    audits,
    compaction,
    comparison,
    conversion,
    deliveries,
    editions,
    explanations,
    loading,
    lookup,
    modelling,
    sql_report,
    text_report,
    trip_report,
)
from flagfall.queries.catalog import QUERIES
from flagfall.session import build_session
from flagfall.sources.parquet import save_table
from flagfall.storage.files import check_locations
from flagfall.storage.retention import expired_versions
from flagfall.streaming import alerts, ingest, matching, summaries

_MAX_DISPLAY_ROWS = 100


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    explain: bool = False,
) -> DataFrame:
    """Run a named query on a data directory and save the result if an output path is given."""
    if output is not None:
        check_locations(spark, [data_dir], output)
    result_df = QUERIES[name](spark, data_dir)
    if explain:
        result_df.explain("formatted")
    return result_df if output is None else save_table(result_df, output)


def list_queries() -> None:
    """Print the name and description of every query."""
    width = max(map(len, QUERIES))
    print(
        "\n".join(
            f"{name:{width}}  {inspect.getdoc(QUERIES[name])}"
            for name in sorted(QUERIES)
        )
    )


def month(text: str) -> date:
    """Parse a YYYY-MM string, such as 2024-01, into the first day of that month."""
    return datetime.strptime(text, "%Y-%m").date()


def named_path(text: str) -> tuple[str, str]:
    """Split a NAME=PATH argument, such as january=trips/2024-01, into its name and path."""
    name, path = text.split("=", maxsplit=1)
    return name, path


COMMANDS = {
    "report": trip_report.run_trip_report,
    "sql-report": sql_report.run_sql_report,
    "sql": sql_report.run_sql,
    "text-report": text_report.run_text_report,
    "compare": comparison.run_comparison,
    "compare-times": comparison.time_trials,
    "compare-editions": editions.compare_editions,
    "explain-report": explanations.explain_report,
    "compare-cache": comparison.compare_caching,
    "all-reports": all_reports.run_all_reports,
    "export-csv": conversion.export_csv,
    "store-by-date": conversion.store_by_date,
    "unify": conversion.unify_deliveries,
    "compact": compaction.compact_trips,
    "list-expired": expired_versions,
    "load-files": loading.load_trip_files,
    "quarantine-lines": loading.quarantine_lines,
    "merge-delivery": deliveries.merge_delivery,
    "upsert-totals": deliveries.upsert_daily_zone_totals,
    "load-zones": lookup.load_zone_lookup,
    "refresh-zones": lookup.refresh_zone_lookup,
    "validate": audits.validate_delivery,
    "curate": audits.curate_month,
    "audit-sample": audits.draw_audit_sample,
    "train": modelling.train_model,
    "score": modelling.score_trips,
    "forecast": modelling.forecast_demand,
    "find-anomalies": modelling.find_anomalies,
    "stream-alerts": alerts.stream_alerts,
    "stream-lines": ingest.stream_records,
    "stream-daily": summaries.stream_daily_demand,
    "stream-hourly": summaries.stream_hourly_totals,
    "stream-spells": summaries.stream_busy_spells,
    "stream-distinct": matching.stream_distinct_trips,
    "stream-refunds": matching.stream_refunded_charges,
    "query": run_query,
}

# CLI options by parameter name. A command's options and defaults come from its function signature.
_OPTIONS = {
    "trips_path": ("--trips", {"help": "Parquet file, folder or glob of trips"}),
    "trips_paths": (
        "--trips",
        {"help": "one or more deliveries of trips", "nargs": "+"},
    ),
    "deliveries": (
        "--deliveries",
        {"help": "each as NAME=PATH", "type": named_path, "nargs": "+"},
    ),
    "zones_path": ("--zones", {"help": "the zone lookup"}),
    "lines_path": (
        "--lines",
        {"help": "folder of raw trip CSV files, or an archive of lines"},
    ),
    "edition_path": ("--edition", {"help": "new edition of the zone lookup as CSV"}),
    "model_path": ("--model", {"help": "folder of a saved model"}),
    "data_dir": (
        "--data-dir",
        {"help": "folder that holds each table as <name>.parquet"},
    ),
    "output": ("--output", {"help": "folder to write to"}),
    "statement": ("--statement", {"help": "a query in Spark SQL"}),
    "days": (
        "--days",
        {"help": "days to count", "type": date.fromisoformat, "nargs": "+"},
    ),
    "month": (
        "--month",
        {"help": "month of the delivery, like 2024-01", "type": month},
    ),
    "top": ("--top", {"help": "length of the top lists", "type": int}),
    "delivery": ("--delivery", {"help": "name under which the delivery counts once"}),
    "files_per_step": (
        "--files-per-step",
        {"help": "files to load at a time", "type": int},
    ),
    "size": ("--size", {"help": "trips to draw per zone", "type": int}),
    "seed": ("--seed", {"help": "seed of the random draw", "type": int}),
    "target": ("--target", {"help": "what to predict", "choices": modelling.TARGETS}),
    "min_score": (
        "--min-score",
        {"help": "lowest anomaly score to save", "type": float},
    ),
    "rows_per_file": (
        "--rows-per-file",
        {"help": "rows that a file should hold", "type": int},
    ),
    "keep_versions": (
        "--keep-versions",
        {"help": "old versions that do not expire", "type": int},
    ),
    "name": (
        "--name",
        {"help": "see `flagfall list`", "choices": QUERIES, "metavar": "NAME"},
    ),
    "explain": ("--explain", {"help": "also show the plan", "action": "store_true"}),
}
# Dataclass parameters expand into one CLI option per field listed here.
_FIELD_OPTIONS = {
    "pace": {
        "interval": (
            "--every",
            {"help": "keep running with this interval, like '1 minute'"},
        ),
        "files_per_batch": (
            "--files-per-batch",
            {"help": "files to take at a time", "type": int},
        ),
    },
    "rule": {
        "min_fare": (
            "--fraud-fare",
            {"help": "suspicious above this fare", "type": float},
        ),
        "max_distance": (
            "--fraud-miles",
            {"help": "suspicious below this length", "type": float},
        ),
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in `COMMANDS`, plus `list`."""
    parser = argparse.ArgumentParser(prog="flagfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
    subparsers.add_parser("list", help=inspect.getdoc(list_queries))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit code 1 if a job failed."""
    arguments = _group_field_options(vars(build_parser().parse_args(argv)))
    command = arguments.pop("command")
    if command == "list":
        list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    try:
        result_df = COMMANDS[command](build_session(), **arguments)
    except (FileNotFoundError, InputError) as error:
        print(f"flagfall: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=80)
    if command == "all-reports" and not result_df.filter("NOT succeeded").isEmpty():
        return 1
    return 0


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name in _FIELD_OPTIONS:
        parser.set_defaults(**{parameter.name: parameter.default})
        for field, (flag, kwargs) in _FIELD_OPTIONS[parameter.name].items():
            default = getattr(parameter.default, field)
            parser.add_argument(flag, dest=field, default=default, **kwargs)
    elif parameter.name in _OPTIONS:
        flag, kwargs = _OPTIONS[parameter.name]
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        parser.add_argument(
            flag, dest=parameter.name, required=required, default=default, **kwargs
        )


def _group_field_options(arguments: dict[str, object]) -> dict[str, object]:
    """Merge the parsed `_FIELD_OPTIONS` values into their dataclass parameters."""
    for name, fields in _FIELD_OPTIONS.items():
        if name in arguments:
            values = {field: arguments.pop(field) for field in fields}
            arguments[name] = replace(arguments[name], **values)
    return arguments
