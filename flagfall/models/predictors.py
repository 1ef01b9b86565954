"""Models that predict a trip's fare, duration and tip probability.

Each `train_*` function saves a model, and each `score_*` function applies it to any later batch.
Fares and durations are log-transformed, which dampens outliers and makes effects multiplicative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rules import has_fare, has_plausible_duration, has_route
from flagfall.functions.times import is_weekend, pickup_date, trip_seconds
from flagfall.models.effects import EffectsModel, Factor
from flagfall.schema import PICKUP_TIME, ROUTE_KEYS

_CARD_PAYMENT_TYPE = 1


def train_fare_model(trips: DataFrame, path: str) -> None:
    """Train the fare model on distance, duration and rate code, with no monetary features."""
    _build_fare_model().fit(_filter_metered_trips(trips), F.log("fare_amount"), path)


def score_fares(trips: DataFrame, path: str) -> DataFrame:
    """Return `predicted_fare` for each trip with a positive fare and distance."""
    predicted_fare = F.exp("estimate").alias("predicted_fare")
    scored = _build_fare_model().predict(_filter_metered_trips(trips), path)
    return scored.select(
        PICKUP_TIME, *ROUTE_KEYS, "trip_distance", "fare_amount", predicted_fare
    )


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Train the duration model on features known at pickup: time, origin and destination."""
    _build_duration_model().fit(_prepare_duration_trips(trips), F.log("seconds"), path)


def score_durations(trips: DataFrame, path: str) -> DataFrame:
    """Return actual `seconds` and `predicted_seconds` for each trip with a plausible duration."""
    predicted_seconds = F.exp("estimate").alias("predicted_seconds")
    scored = _build_duration_model().predict(_prepare_duration_trips(trips), path)
    return scored.select(PICKUP_TIME, *ROUTE_KEYS, "seconds", predicted_seconds)


def train_tip_model(trips: DataFrame, path: str) -> None:
    """Train the tip probability model on card trips only, as cash tips are rarely recorded."""
    _build_tip_model().fit(
        _prepare_card_trips(trips), F.col("tipped").cast("double"), path
    )


def score_tips(trips: DataFrame, path: str) -> DataFrame:
    """Return the `tipped` label and predicted `tip_probability` for each card trip."""
    probability = F.least(F.greatest("estimate", F.lit(0.0)), F.lit(1.0)).alias(
        "tip_probability"
    )
    scored = _build_tip_model().predict(_prepare_card_trips(trips), path)
    return scored.select(
        PICKUP_TIME, "pulocationid", "fare_amount", "tipped", probability
    )


def _filter_metered_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(has_fare() & (F.col("trip_distance") > 0))


def _prepare_duration_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(has_route() & has_plausible_duration()).withColumn(
        "seconds", trip_seconds()
    )


def _prepare_card_trips(trips: DataFrame) -> DataFrame:
    is_eligible = (
        (F.col("payment_type") == _CARD_PAYMENT_TYPE)
        & has_fare()
        & F.col("tip_amount").isNotNull()
    )
    return trips.filter(is_eligible).withColumn("tipped", F.col("tip_amount") > 0)


def _build_fare_model() -> EffectsModel:
    minutes = F.when(has_plausible_duration(), trip_seconds() / 60)
    return EffectsModel(
        features={
            "tariff": F.col("ratecodeid"),
            "distance_band": _log_bucket(F.col("trip_distance"), 8),
            "duration_band": _log_bucket(minutes, 5),
        },
        factors=[
            Factor(("distance_band",), prior_rows=0),
            Factor(("tariff", "distance_band"), prior_rows=0.5),
            Factor(("tariff", "distance_band", "duration_band"), prior_rows=1),
        ],
    )


def _build_duration_model() -> EffectsModel:
    return EffectsModel(
        features={
            "same_zone": F.col("pulocationid") == F.col("dolocationid"),
            "weekend": is_weekend(pickup_date()),
            "hour": F.hour(PICKUP_TIME),
            "origin": F.col("pulocationid"),
            "destination": F.col("dolocationid"),
        },
        factors=[
            # Fit high-volume routes first so that they do not bias the effects below.
            Factor(("origin", "destination"), prior_rows=30),
            Factor(("same_zone",), prior_rows=1),
            Factor(("weekend", "hour"), prior_rows=20),
            Factor(("origin",), prior_rows=2),
            Factor(("destination",), prior_rows=2),
            Factor(("origin", "destination"), prior_rows=0.5),
        ],
    )


def _build_tip_model() -> EffectsModel:
    return EffectsModel(
        features={
            "origin": F.col("pulocationid"),
            "fare_band": _log_bucket(F.col("fare_amount"), 1.5),
            "hour": F.hour(PICKUP_TIME),
        },
        factors=[
            Factor(("origin",), prior_rows=6),
            Factor(("fare_band",), prior_rows=200),
            Factor(("hour",), prior_rows=200),
        ],
    )


def _log_bucket(value: Column, resolution: float) -> Column:
    """Assign log-scale buckets, each about `1 / resolution` wider than the previous one."""
    return F.floor(F.log1p(value) * resolution)
