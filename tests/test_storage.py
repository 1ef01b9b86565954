from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from flagfall.sources.parquet import save_table
from flagfall.storage.files import check_locations
from flagfall.storage.retention import expired_versions
from flagfall.storage.scratch import drop_materialized, materialize, create_scratch_path
from flagfall.storage.store import Store, Table
from tests.comparing import assert_rows_equal
from tests.stopping import stopped_at_move

LOG = Table("log", "amount bigint, day date", "day")
TOTALS = Table("totals", "amount bigint, day date", "day")
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


def make_amounts_writer(spark, amount_by_day):
    """Return a callback that appends the amounts to the log and adds them to the daily totals."""
    entries = (
        F.struct(
            F.lit(amount).cast("bigint").alias("amount"),
            F.lit(day).cast("date").alias("day"),
        )
        for day, amount in amount_by_day.items()
    )
    amounts_df = spark.tvf.inline(F.array(*entries))

    def write(change):
        change.append(LOG, amounts_df)
        change.upsert(
            TOTALS, amounts_df, lambda df: df.groupBy("day").sum().toDF("day", "amount")
        )

    return write


def test_apply_is_idempotent_per_change_id(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read(TOTALS).collect() == []
    for change_id in ("a", "a", "b"):
        store.apply(change_id, make_amounts_writer(spark, {FIRST: 1, None: 5}))
    assert_rows_equal(store.read(TOTALS), [(2, FIRST), (10, None)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "log")), [(1, FIRST), (5, None)] * 2
    )


@pytest.mark.parametrize("move", range(1, 8))
def test_crash_at_any_step_does_not_lose_or_duplicate_rows(spark, tmp_path, move):
    store = Store(spark, str(tmp_path))
    store.apply("a", make_amounts_writer(spark, {FIRST: 1, SECOND: 2}))
    with stopped_at_move(move):
        store.apply("b", make_amounts_writer(spark, {SECOND: 10, THIRD: 20}))
    store.apply("c", make_amounts_writer(spark, {SECOND: 100}))
    store.apply("b", make_amounts_writer(spark, {SECOND: 10, THIRD: 20}))
    assert_rows_equal(store.read(TOTALS), [(1, FIRST), (112, SECOND), (20, THIRD)])
    assert_rows_equal(
        store.read(LOG).select("amount"), [(1,), (2,), (10,), (20,), (100,)]
    )


def test_job_deletes_only_its_own_expired_versions(spark, tmp_path):
    Store(spark, str(tmp_path)).apply("earlier", make_amounts_writer(spark, {FIRST: 1}))
    store = Store(spark, str(tmp_path), keep_versions=1)
    for change_id in "abcd":
        store.apply(change_id, make_amounts_writer(spark, {FIRST: 1}))
    retained_dirs = tmp_path.glob("_changes/applied/*/superseded/totals/*")
    assert sorted(
        spark.read.parquet(str(path)).first().amount for path in retained_dirs
    ) == [1, 4]
    (expired,) = expired_versions(spark, str(tmp_path)).collect()
    assert expired.path.endswith("/applied/a/superseded/totals/day=2024-01-01")


def test_all_but_latest_versions_of_overwritten_table_expire(spark, tmp_path):
    for run in range(4):
        save_table(spark.range(run, run + 1), str(tmp_path / "table"))
    (tmp_path / "_replaced" / "table-by-hand").mkdir()
    expired_paths = [
        row.path for row in expired_versions(spark, str(tmp_path / "table")).collect()
    ]
    assert_rows_equal(spark.read.parquet(*expired_paths), [(0,), (1,)])


def test_drop_materialized_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(3), "own")
    saved_df = save_table(spark.range(3), f"{tmp_path}/saved")
    scratch_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
    drop_materialized(scratch_df, saved_df)
    assert not scratch_dir.exists() and saved_df.count() == 3


def test_overwritten_partition_can_become_empty(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.apply("a", make_amounts_writer(spark, {FIRST: 1, SECOND: 2}))
    updated_df = store.read(TOTALS, [FIRST]).withColumn("day", F.lit(THIRD))
    store.apply("b", lambda change: change.replace_days(TOTALS, updated_df, [FIRST]))
    assert_rows_equal(store.read(TOTALS), [(2, SECOND), (1, THIRD)])


@pytest.mark.parametrize("change_id", ["", "../up", "_hidden", "a/b"])
def test_invalid_change_id_is_rejected(spark, tmp_path, change_id):
    with pytest.raises(ValueError, match="letters"):
        Store(spark, str(tmp_path)).apply(
            change_id, make_amounts_writer(spark, {FIRST: 1})
        )


@pytest.mark.parametrize("output", ["in", "in/", "in/below", ".", "other/../in"])
def test_output_path_overlapping_input_is_rejected(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    check_locations(spark, [f"{tmp_path}/in"], f"{tmp_path}/in-beside")
    with pytest.raises(ValueError, match="overlaps"):
        check_locations(spark, [f"file://{tmp_path}/in"], f"{tmp_path}/{output}")


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    save_table(spark.range(2), path)
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        save_table(failing_df, path)
    assert_rows_equal(spark.read.parquet(path), [(0,), (1,)])


@pytest.mark.parametrize("move", [1, 2])
def test_next_write_recovers_from_interrupted_overwrite(spark, tmp_path, move):
    path = str(tmp_path / "table")
    save_table(spark.range(2), path)
    with stopped_at_move(move):
        save_table(spark.range(5), path)
    assert_rows_equal(save_table(spark.range(7, 8), path), [(7,)])
    (backup_dir,) = tmp_path.glob("_replaced/table-*")
    assert_rows_equal(spark.read.parquet(str(backup_dir)), [(0,), (1,)])


def test_materialize_writes_to_scratch_dir(spark):
    scratch_root = (
        create_scratch_path(spark, "any").rsplit("/", 1)[0].removeprefix("file:")
    )
    materialized_df = materialize(spark.range(3), "numbers")
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert all(scratch_root in file for file in materialized_df.inputFiles())


def mock_cluster_session(conf):
    """Return a mock SparkSession for a YARN cluster."""
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert create_scratch_path(session, "x").startswith("hdfs:///shared/flagfall/x-")
    session.sparkContext.setCheckpointDir.assert_not_called()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_path(mock_cluster_session({}), "x")
