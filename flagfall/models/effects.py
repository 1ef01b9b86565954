"""An additive model whose terms are lookup tables.

An estimate is the global mean plus one effect per factor, such as the pickup zone or the hour.
Factors are fitted sequentially, each to the residuals of the previous ones, with all trips weighted
equally. Training scans the trips once, and scoring takes a few joins to small tables. A saved model
is a directory of Parquet tables that an analyst can inspect.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.joins import broadcast_if_small, join_null_safe
from flagfall.sources.parquet import save_table
from flagfall.storage.files import replacing
from flagfall.storage.scratch import drop_materialized, materialize


@dataclass(frozen=True)
class Factor:
    """A model term with one effect per combination of `features`, treating null as a category.

    Each effect is shrunk towards 0 as if there were `prior_rows` extra rows with zero residual, so
    a rare combination mostly falls back on the earlier factors, and an unseen one does so entirely.
    """

    features: tuple[str, ...]
    prior_rows: float

    def table(self, step: int) -> str:
        """Return the factor's table name in a saved model that fits it at `step`."""
        return f"{step}_by_" + "_and_".join(self.features)


@dataclass(frozen=True)
class EffectsModel:
    """An additive model defined by named trip `features` and the `factors` built from them."""

    features: Mapping[str, Column]
    factors: Sequence[Factor]

    def fit(self, trips: DataFrame, target: Column, path: str) -> None:
        """Fit the model to `target` and save it at `path`, fully replacing any existing model."""
        groups = (
            trips.withColumns(dict(self.features))
            .groupBy(*self.features)
            .agg(F.count("*").alias("rows"), F.avg(target).alias("target"))
        )
        groups = materialize(groups, "training")
        with replacing(trips.sparkSession, path) as staging_path:
            self._fit_factors(groups, staging_path)
        drop_materialized(groups)

    def predict(self, trips: DataFrame, path: str) -> DataFrame:
        """Add a non-null `estimate` to each trip using the model saved at `path`."""
        spark = trips.sparkSession
        mean = spark.read.schema("mean double").parquet(f"{path}/mean").first().mean
        scored = trips.withColumns({**self.features, "estimate": F.lit(mean)})
        for step, factor in enumerate(self.factors, start=1):
            schema = scored.select(*factor.features, F.lit(0.0).alias("effect")).schema
            effects = spark.read.schema(schema).parquet(f"{path}/{factor.table(step)}")
            scored = _add_effects(scored, effects, factor)
        return scored.select(*trips.columns, "estimate")

    def _fit_factors(self, groups: DataFrame, path: str) -> None:
        mean = groups.agg(_regularized_mean(F.col("target")).alias("mean"))
        groups = groups.withColumn(
            "estimate", F.lit(save_table(mean, f"{path}/mean").first().mean)
        )
        residual = F.col("target") - F.col("estimate")
        for step, factor in enumerate(self.factors, start=1):
            effect = _regularized_mean(residual, factor.prior_rows)
            effects = groups.groupBy(*factor.features).agg(effect.alias("effect"))
            groups = _add_effects(
                groups, save_table(effects, f"{path}/{factor.table(step)}"), factor
            )


def _regularized_mean(value: Column, prior_rows: float = 0) -> Column:
    return F.zeroifnull(F.sum(F.col("rows") * value) / (F.sum("rows") + prior_rows))


def _add_effects(rows: DataFrame, effects: DataFrame, factor: Factor) -> DataFrame:
    joined = join_null_safe(rows, broadcast_if_small(effects), factor.features, "left")
    return joined.withColumn(
        "estimate", F.col("estimate") + F.zeroifnull("effect")
    ).drop("effect")
