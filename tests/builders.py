"""Builders for small test datasets. All rows and CSV lines are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.schema import (
    DROPOFF_TIME,
    LINE_SCHEMA,
    PICKUP_TIME,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)

TRIP_HEADER = ",".join(TRIP_SCHEMA.names).replace("vendorid", "VendorID")
ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"'

# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(
    pickup: datetime | str | None = "2024-01-10 12:00", seconds: float = 600, **changes
) -> dict:
    """Build a trip record with default values, overriding the columns in `changes`."""
    pickup = at(pickup) if isinstance(pickup, str) else pickup
    dropoff = pickup and pickup + timedelta(seconds=seconds)
    amounts = (10.0, 0.5, 0.4, 2.0, 0.0, 0.8, 13.7, 0.0, 0.0)
    defaults = dict(
        zip(TRIP_SCHEMA.names, (1, pickup, dropoff, 1, 2.0, 1, "N", 1, 2, 1, *amounts))
    )
    assert changes.keys() <= defaults.keys()
    return {**defaults, **changes}


def route_trips(
    pickup_zone_id: int | None, dropoff_zone_id: int | None, count: int = 1, **changes
) -> list[dict]:
    return [
        trip(pulocationid=pickup_zone_id, dolocationid=dropoff_zone_id, **changes)
    ] * count


def refund_of(charge: dict) -> dict:
    amount_columns = ("fare_amount", "tip_amount", "total_amount")
    negated = {name: -charge[name] for name in amount_columns if charge[name]}
    return {**charge, **negated, "payment_type": 4}


def to_csv_line(row: Mapping[str, object] | None = None, **overrides: str) -> str:
    """Format a trip as a CSV line, overriding the given fields with raw text."""

    def format_value(value: object) -> str:
        return value.isoformat() if isinstance(value, datetime) else str(value)

    values = {**(row or trip()), **overrides}
    return ",".join(
        "" if value is None else format_value(value) for value in values.values()
    )


def write_table(
    path: Path, rows: Sequence[dict], schema: StructType, files: int = 1
) -> str:
    """Append rows to a Parquet directory, distributing them round-robin across new files."""
    path.mkdir(parents=True, exist_ok=True)
    start_index = len(list(path.glob("*.parquet")))
    for index in range(files):
        table = pa.Table.from_pylist(list(rows[index::files]), to_arrow_schema(schema))
        pq.write_table(table, path / f"part-{start_index + index}.parquet")
    return str(path)


def write_trips(path: Path, rows: Sequence[dict], files: int = 1) -> str:
    return write_table(path, rows, TRIP_SCHEMA, files)


def write_zones(path: Path, zones: Iterable[tuple]) -> str:
    return write_table(
        path, [dict(zip(ZONE_SCHEMA.names, zone)) for zone in zones], ZONE_SCHEMA
    )


def write_text(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def write_data_folder(
    data_dir: Path,
    trips: Sequence[dict] = (),
    next_trips: Sequence[dict] = (),
    zones: Sequence[tuple] = (),
    trip_files: Mapping[str, Sequence[str]] | None = None,
    zone_lines: Sequence[str] = (),
) -> str:
    """Write all input tables. Raw lines are reversed because their order is not guaranteed."""
    trip_line_rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in (trip_files or {}).items()
        for line_no, line in enumerate(lines, start=1)
    ]
    zone_line_rows = [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(zone_lines, start=1)
    ]
    write_trips(data_dir / "trips.parquet", trips, files=3)
    write_trips(data_dir / "next_trips.parquet", next_trips, files=2)
    write_zones(data_dir / "zones.parquet", zones)
    write_table(
        data_dir / "trip_lines.parquet", trip_line_rows[::-1], LINE_SCHEMA, files=2
    )
    write_table(data_dir / "zone_lines.parquet", zone_line_rows[::-1], LINE_SCHEMA[1:])
    return str(data_dir)


EDGE_CASE_ZONES = [
    (1, "North", "Twin", "Core"),
    (2, "East", "Twin", "Core"),
    (3, "East", "Twin", None),
    (4, "east", "twin ", "Outer"),
    (5, None, "Pré", "Outer"),
    (6, "East", "Pré", "Outer"),
    (7, "Unknown", None, "Outer"),
    (8, "East", "Unknown", "Outer"),
    (50, "North", "Never visited", "Outer"),
    (51, None, None, None),
]
EDGE_CASE_ZONE_LINES = [
    ZONE_HEADER,
    '1,"North","Twin","Core"',
    '2,"East","Old name","Core"',
    '3,"East","Twin",',
    ' +4 ,"east",,"Outer"',
    ZONE_HEADER,
    '2,"East","New name","Core"',
    '6,"East","Pré","Outer"',
    '60,"South","Quay, upper",""',
    "61,South,N/A",
]
# Synthetic, deliberately malformed CSV lines.
EDGE_CASE_TRIP_LINES = [
    "",
    "   ",
    TRIP_HEADER,
    TRIP_HEADER.upper(),
    ",".join(to_csv_line().split(",")[:16]),
    ",".join(to_csv_line().split(",")[:17]),
    to_csv_line() * 500,
    to_csv_line(store_and_fwd_flag="a\rb") + "\r",
    *(
        to_csv_line(passenger_count=text, pulocationid=text)
        for text in (
            "",
            " ",
            " 3 ",
            "+3",
            "-3",
            "3.0",
            "x",
            "\t3",
            "٣",
            "9" * 19,
            '"3"',
        )
    ),
    *(
        to_csv_line(fare_amount=text, total_amount=text)
        for text in (
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1.25E1",
            ".5",
            "5.",
            "5d",
            "0x1p3",
            "0.125",
        )
    ),
    *(
        to_csv_line(tip_amount=text)
        for text in (" 2.5 ", '"2.5"', '""', "−2.5", "1_0", ".", "1e")
    ),
    *(
        to_csv_line(tpep_pickup_datetime=text)
        for text in (
            "",
            "soon",
            "2024-01-15",
            "2024-01-32T10:00:00",
            "2024-01-15 10:00:00",
        )
    ),
    *(
        to_csv_line(tpep_dropoff_datetime=f"2024-01-15T{text}")
        for text in ("24:00:00", "10:00:00Z", "10:00:00.1", "10:00:00.1234567", "10:00")
    ),
    *(
        to_csv_line(store_and_fwd_flag=text)
        for text in ('"a,b"', '"say ""y"""', " n ", "Ñ")
    ),
]


def make_edge_case_trips(seed: int, count: int = 400) -> list[dict]:
    """Generate trips with nulls, boundary values, refunds and duplicates.

    The data is skewed: copies of one record make up a third of the rows.
    """
    rng = random.Random(seed)
    boundary_times = [
        DST_GAP_TIME,
        *map(
            at, ("2024-01-01", "2024-01-01 23:59:59.999999", "2024-01-02", "2024-02-01")
        ),
        *map(
            at,
            (
                "1969-12-31 23:55:30",
                "2009-01-01 08:00",
                "2023-11-05 01:30",
                "2031-05-18",
            ),
        ),
    ]
    zone_ids = [1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 998, 2**53 + 1, 2**53 + 2]
    fares = [0.0, 0.1, 7.1, 7.1, 21.3, 20.0, 20.01, 50.0, 50.01, 100.0, 9e4]
    rows = []
    for _ in range(count):
        midnight = at(
            rng.choice(["2024-01-03", "2024-01-15", "2024-01-16", "2024-01-31"])
        )
        pickup = midnight + timedelta(minutes=5 * rng.randrange(-12, 12))
        pickup += timedelta(microseconds=rng.choice([0, 0, 0, 1, 250_000]))
        row = trip(
            rng.choice(boundary_times) if rng.random() < 0.15 else pickup,
            rng.choice(
                [-60, 0, 0.5, 300, 300, 600.9, 900, rng.randrange(3000), 86_400]
            ),
            vendorid=rng.choice([1, 2, 8]),
            passenger_count=rng.choice([0, 1, 1, 6]),
            trip_distance=rng.choice(
                [0.0, 0.3, 0.5, 0.99, 1.0, 2.0, 5.0, 5.01, 90_000.5]
            ),
            store_and_fwd_flag=rng.choice(
                ["N", "N", "n", " N ", "", '"', "a,b", "\\", "x\r\ny"]
            ),
            pulocationid=rng.choice([*zone_ids, 700]),
            dolocationid=rng.choice([*zone_ids, 800]),
            payment_type=rng.randrange(5),
            fare_amount=rng.choice(fares),
            tip_amount=rng.randrange(900) / 100,
            total_amount=rng.choice(
                [0.0, rng.randrange(9000) / 100, rng.randrange(9000) / 100]
            ),
        )
        rows.append(
            {
                name: None if rng.random() < 0.04 else value
                for name, value in row.items()
            }
        )
    refunds = [refund_of(row) for row in rng.choices(rows, k=count // 8)]
    unmatched_refunds = [{**row, DROPOFF_TIME: at("2024-01-20")} for row in refunds[:5]]
    rows += refunds + unmatched_refunds + rng.choices(rows + refunds, k=count // 8)
    rows += [trip()] * (len(rows) // 2) + [dict.fromkeys(TRIP_SCHEMA.names)] * 2
    rng.shuffle(rows)
    return rows


def write_edge_case_folder(data_dir: Path) -> str:
    trips = make_edge_case_trips(seed=1)
    redelivered_trips = [
        row for row in trips[:150] if row[PICKUP_TIME] is None or row["vendorid"] != 2
    ]
    lines = [
        to_csv_line(row, store_and_fwd_flag="N")
        for row in make_edge_case_trips(seed=3, count=150)
    ]
    files = {
        "b.csv": [TRIP_HEADER, *lines[:100], *EDGE_CASE_TRIP_LINES],
        "a.csv": [TRIP_HEADER, *lines[100:]],
        "c.csv": [TRIP_HEADER],
    }
    next_trips = make_edge_case_trips(seed=2, count=100) + redelivered_trips
    return write_data_folder(
        data_dir, trips, next_trips, EDGE_CASE_ZONES, files, EDGE_CASE_ZONE_LINES
    )
