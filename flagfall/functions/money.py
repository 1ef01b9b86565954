"""Monetary sums and means whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate magnitude at which a double loses cent precision.
_MAX_EXACT_AMOUNT = 1e13


def cents(amount: Column | str) -> Column:
    """Convert the amount to a whole number of cents for exact comparisons."""
    return F.rint(_to_column(amount) * 100)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts exactly to the cent, or return null if there are none.

    Whole cents sum without rounding error up to a total of 9e13, where a double can no longer
    represent cents anyway. This is faster than decimals and, unlike integers, cannot overflow.
    Residuals (fractional cents and extremely large amounts) are summed separately, so nothing is
    dropped. The result can be re-aggregated without loss of precision.
    """
    amount = _to_column(amount)
    whole_cents = F.when(F.abs(amount) < _MAX_EXACT_AMOUNT, cents(amount)).otherwise(
        0.0
    )
    return F.sum(whole_cents) / 100 + F.sum(amount - whole_cents / 100)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return `money_sum`, or 0 if there are no non-null amounts."""
    return F.coalesce(money_sum(amount), F.lit(0.0))


def money_mean(amount: Column | str) -> Column:
    """Return the unrounded mean of the non-null amounts, or null if there are none."""
    return F.try_divide(money_sum(amount), F.count(amount))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
