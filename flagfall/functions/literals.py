"""Embed small Python values as query plan literals, each sent to the JVM in a single call."""

import json
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_array_literal(values: np.ndarray) -> Column:
    """Convert an N-dimensional array to nested arrays of doubles; `lit` only supports 1-D."""
    nested_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), nested_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of rows. Missing keys become null.

    Unlike `createDataFrame`, this starts no Python workers.
    """
    payload = F.lit(json.dumps(list(rows)))
    return spark.tvf.inline(
        F.from_json(payload, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    )
