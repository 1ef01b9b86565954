"""Sorting, top-k selection and exact quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)


def rank_by_measure(
    df: DataFrame, measure: str, keys: Sequence[str], k: int | None = None
) -> DataFrame:
    """Sort by `measure` descending, then by `keys`, treating null as the lowest value.

    If `k` is set, return only the top `k` rows. Each task keeps a local top-k, avoiding a full sort.
    """
    ordered = df.orderBy(F.desc(measure), *keys)
    return ordered if k is None else ordered.limit(k)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, Fraction],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's `trip_count` n and, for each quantile q, the value at rank ceil(q * n).

    Values are aggregated into a histogram before the shuffle, so the sort scales with a group's
    distinct values rather than its row count. `totals` are additional sums or counts to compute
    in the same pass. `value` must not be null.
    """
    totals = {"trip_count": F.count("*"), **(totals or {})}
    histogram = df.groupBy(*keys, value.alias("value")).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    running_window = Window.partitionBy(*keys).orderBy("value")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "last_position": F.sum("trip_count").over(running_window),
            "group_size": F.sum("trip_count").over(group_window),
        }
    )

    def value_at_quantile(q: Fraction) -> Column:
        reaches_rank = (
            ranked.last_position * q.denominator >= ranked.group_size * q.numerator
        )
        return F.min(F.when(reaches_rank, ranked.value))

    return ranked.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(value_at_quantile(q).alias(name) for name, q in quantiles.items()),
    )
