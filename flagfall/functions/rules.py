"""Business rules shared across analyses. Fare and distance thresholds are exclusive."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.times import trip_seconds

EXPENSIVE_FARE_THRESHOLD = 20.0
LONG_DISTANCE_THRESHOLD = 5.0
# Longer durations indicate that the meter was left running.
MAX_TRIP_SECONDS = 10_800


@dataclass(frozen=True)
class FraudRule:
    """Flags high fares on very short trips, by default only for trips with passengers."""

    min_fare: float = 50.0
    max_distance: float = 1.0
    require_passengers: bool = True

    def matches(self) -> Column:
        """Check whether a trip is suspicious. Trips with a null in a checked column never match."""
        is_high_fare = F.col("fare_amount") > self.min_fare
        is_short_trip = F.col("trip_distance") < self.max_distance
        if self.require_passengers:
            return is_high_fare & is_short_trip & (F.col("passenger_count") > 0)
        return is_high_fare & is_short_trip


STRICT_RULE = FraudRule()
LOOSE_RULE = FraudRule(require_passengers=False)


def has_fare() -> Column:
    """Check whether the fare is positive, as opposed to refunded, waived or null."""
    return F.col("fare_amount") > 0


def is_expensive(min_fare: float = EXPENSIVE_FARE_THRESHOLD) -> Column:
    """Check whether the fare exceeds `min_fare`."""
    return F.col("fare_amount") > min_fare


def is_long(min_distance: float = LONG_DISTANCE_THRESHOLD) -> Column:
    """Check whether the distance exceeds `min_distance` miles."""
    return F.col("trip_distance") > min_distance


def has_route() -> Column:
    """Check whether the pickup and drop-off zone ids are both non-null."""
    return F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()


def has_plausible_duration() -> Column:
    """Check whether the duration is between one second and `MAX_TRIP_SECONDS`, inclusive."""
    return trip_seconds().between(1, MAX_TRIP_SECONDS)


def positive_or_null(column_name: str) -> Column:
    """Replace non-positive values with null so that aggregates skip them."""
    return F.when(F.col(column_name) > 0, F.col(column_name))


def tip_pct() -> Column:
    """Return the tip as a percentage of the fare; null for a null tip or no positive fare."""
    return F.try_divide(100 * F.col("tip_amount"), positive_or_null("fare_amount"))
