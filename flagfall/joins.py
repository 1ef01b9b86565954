"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.tuning import MEGABYTE, estimate_size_bytes

BROADCAST_LIMIT_BYTES = 16 * MEGABYTE


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most `BROADCAST_LIMIT_BYTES`.

    Larger DataFrames get no hint and use a shuffle join, where AQE handles skewed keys.
    """
    return F.broadcast(df) if estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
