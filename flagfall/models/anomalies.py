"""Multivariate anomaly scores over a trip's fare, distance, duration and tip.

On a log scale the measures of typical trips are strongly correlated: longer rides take longer and
cost more. The score is the Mahalanobis distance from a Gaussian fitted to them. It is high for a
fare that is inconsistent with its ride even when each individual value is common, which fixed
thresholds cannot detect.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.literals import create_literal_df
from flagfall.functions.rules import STRICT_RULE, FraudRule
from flagfall.functions.times import trip_seconds
from flagfall.storage.scratch import drop_materialized, materialize

MEASURES = ("fare", "distance", "duration", "tip")

# Trips whose measures differ by less than about 5% are binned together for fitting.
_GRID_STEP = 0.05
# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_SCALE_FACTOR = 1.4826
# 99% of a four-dimensional Gaussian lies within this Mahalanobis distance of its mean.
_MAX_INLIER_DISTANCE = 3.64
# Added to every variance to keep the covariance invertible when a measure is constant.
_VARIANCE_FLOOR = 1e-4
_NUM_REFITS = 2


@dataclass(frozen=True)
class GaussianModel:
    """The mean vector and covariance matrix of the `MEASURES` of typical trips."""

    centre: np.ndarray
    covariance: np.ndarray

    def offsets(self) -> list[Column]:
        """Return each measure's deviation from the mean, or 0 where the measure is null."""
        means = zip(MEASURES, self.centre.tolist())
        return [F.coalesce(F.col(name) - mean, F.lit(0.0)) for name, mean in means]

    def precisions(self) -> np.ndarray:
        """Return the inverse covariance per bitmask of non-null measures, with 0 for null ones."""
        num_measures = len(MEASURES)
        precisions = np.zeros((2**num_measures, num_measures, num_measures))
        for bitmask in range(1, 2**num_measures):
            observed = [i for i in range(num_measures) if bitmask >> i & 1]
            block = np.ix_(observed, observed)
            precisions[bitmask][block] = np.linalg.inv(self.covariance[block])
        return precisions


def trip_anomaly_scores(trips: DataFrame, rule: FraudRule = STRICT_RULE) -> DataFrame:
    """Add `anomaly_score`, `main_cause` and `flagged_by_rule` to every trip.

    Typical trips score below about 4. `main_cause` is the measure least consistent with the others.
    A trip is scored on its non-null measures; if all are null, it scores 0 and has a null cause.
    """
    return score_anomalies(trips, fit_gaussian_model(trips)).withColumn(
        "flagged_by_rule", rule.matches().eqNullSafe(True)
    )


def score_anomalies(trips: DataFrame, model: GaussianModel) -> DataFrame:
    """Add `anomaly_score` and `main_cause` using a model fitted to these or other trips."""
    bitmask = sum(
        F.when(F.isnull(name), 0).otherwise(2**i) for i, name in enumerate(MEASURES)
    )
    centred = _with_measures(trips).withColumns(
        {"pattern": bitmask, **dict(zip(MEASURES, model.offsets()))}
    )
    joined = centred.join(
        F.broadcast(_precisions_by_pattern(trips.sparkSession, model)), "pattern"
    )
    offsets = [F.col(name) for name in MEASURES]
    weighted_offsets = {
        f"{name}_pull": _dot(
            [F.col(f"{name}_by_{other}") for other in MEASURES], offsets
        )
        for name in MEASURES
    }
    squared_distance = _dot([F.col(column) for column in weighted_offsets], offsets)
    return joined.withColumns(weighted_offsets).select(
        *trips.columns,
        F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("anomaly_score"),
        _most_anomalous_measure().alias("main_cause"),
    )


def fit_gaussian_model(trips: DataFrame) -> GaussianModel:
    """Fit a Gaussian to trips with no null measures or outlier ratios, then refit on the inliers.

    The trips are scanned once and aggregated into fine bins. Every fit weights each bin by its
    full trip count.
    """
    grid = (
        (F.rint(F.col(name) / _GRID_STEP) * _GRID_STEP).alias(name) for name in MEASURES
    )
    counts = _with_measures(trips).groupBy(*grid).agg(F.count("*").alias("weight"))
    materialized = materialize(counts, "measures")
    bins = materialized.dropna()
    model = _fit_weighted_gaussian(_filter_ratio_outliers(bins))
    for _ in range(_NUM_REFITS):
        offsets = model.offsets()
        weighted_offsets = [
            _dot(row, offsets) for row in np.linalg.inv(model.covariance).tolist()
        ]
        model = _fit_weighted_gaussian(
            bins.filter(_dot(weighted_offsets, offsets) <= _MAX_INLIER_DISTANCE**2)
        )
    drop_materialized(materialized)
    return model


def _filter_ratio_outliers(bins: DataFrame) -> DataFrame:
    """Keep the bins whose fare per mile, fare per minute and speed are all near the median.

    The median and MAD stay robust even if nearly half of the trips are duplicates of one outlier.
    """

    def compute_medians(values: list[Column]) -> list[float]:
        row = bins.agg(
            *(F.percentile(value, 0.5, bins.weight) for value in values)
        ).first()
        return [median or 0.0 for median in row]

    ratios = [
        F.col(left) - F.col(right) for left, right in combinations(MEASURES[:3], 2)
    ]
    deviations = [
        F.abs(ratio - median) for ratio, median in zip(ratios, compute_medians(ratios))
    ]
    for deviation, mad in zip(deviations, compute_medians(deviations)):
        threshold = _MAX_INLIER_DISTANCE * _MAD_SCALE_FACTOR * max(mad, _GRID_STEP)
        bins = bins.filter(deviation <= threshold)
    return bins


def _fit_weighted_gaussian(bins: DataFrame) -> GaussianModel:
    size = len(MEASURES)
    measures = [F.col(name) for name in MEASURES]
    terms = measures + [
        left * right for left, right in combinations_with_replacement(measures, 2)
    ]
    means = bins.agg(
        *(F.sum(term * bins.weight) / F.sum("weight") for term in terms)
    ).first()
    means = np.array([mean or 0.0 for mean in means])
    centre = means[:size]
    second_moments = np.zeros((size, size))
    upper = np.triu_indices(size)
    second_moments[upper] = second_moments.T[upper] = means[size:]
    return GaussianModel(
        centre,
        second_moments - np.outer(centre, centre) + _VARIANCE_FLOOR * np.eye(size),
    )


def _precisions_by_pattern(spark: SparkSession, model: GaussianModel) -> DataFrame:
    """Return the precision matrices as a 16-row lookup table with columns like `fare_by_tip`."""
    names = [f"{left}_by_{right}" for left, right in product(MEASURES, repeat=2)]
    rows = (
        dict(zip(names, precision.flat), pattern=bitmask)
        for bitmask, precision in enumerate(model.precisions())
    )
    schema = ", ".join(["pattern int", *(f"{name} double" for name in names)])
    return create_literal_df(spark, rows, schema)


def _most_anomalous_measure() -> Column:
    """Return the non-null measure with the largest absolute z-score conditional on the others."""
    z_scores = {
        name: F.try_divide(F.abs(f"{name}_pull"), F.sqrt(f"{name}_by_{name}"))
        for name in MEASURES
    }
    max_z_score = F.greatest(*z_scores.values())
    return F.coalesce(
        *(F.when(z_score == max_z_score, name) for name, z_score in z_scores.items())
    )


def _with_measures(trips: DataFrame) -> DataFrame:
    """Add the log-scaled measures, using absolute amounts because a refund negates its charge."""
    fare = F.abs("fare_amount")
    return trips.withColumns(
        {
            "fare": F.log1p(fare),
            "distance": _signed_log(F.col("trip_distance")),
            "duration": _signed_log(trip_seconds() / 60),
            "tip": F.log1p(F.abs("tip_amount") / (fare + 1)),
        }
    )


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _dot(weights: Sequence[Column | float], values: Sequence[Column]) -> Column:
    return sum(value * weight for weight, value in zip(weights, values))
