import itertools
import os

import pytest

from flagfall.session import create_local_session
from flagfall.sources.parquet import read_trips
from flagfall.sources.zones import read_zones
from tests.builders import (
    write_data_folder,
    write_edge_case_folder,
    write_trips,
    write_zones,
)


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a time zone with DST. Results must not depend on the time zone."""
    session = create_local_session(
        settings={"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_trips(spark, tmp_path):
    """Return a factory that builds a trips DataFrame backed by multiple Parquet files."""
    paths = (tmp_path / f"trips-{index}" for index in itertools.count())
    return lambda rows: read_trips(spark, write_trips(next(paths), rows, files=2))


@pytest.fixture
def make_zones(spark, tmp_path):
    paths = (tmp_path / f"zones-{index}" for index in itertools.count())
    return lambda rows: read_zones(spark, write_zones(next(paths), rows))


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable automatic and size-checked broadcasts so those joins fall back to a shuffle."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("flagfall.joins.BROADCAST_LIMIT_BYTES", -1)
