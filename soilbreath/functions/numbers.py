"""Numeric expressions that are exact for integers and well defined for NaN and infinities."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from soilbreath.gases import MOLAR_VOLUME

# Scale factor from median absolute deviation to standard deviation for Gaussian noise.
MAD_TO_STD = 1.4826


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero. Also accepts two intervals."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact result of floor division. The divisor must be positive."""
    return quotient(dividend, divisor) - (dividend % divisor < 0).cast("long")


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def all_equal(value: Column | str) -> Column:
    """Return whether all non-null values in a group equal the same finite number."""
    return F.max(value) - F.min(value) == 0


def stable_avg(value: Column | str) -> Column:
    """Return the group mean, exact for equal values so that a constant channel cancels to zero."""
    return F.when(all_equal(value), F.min(value)).otherwise(F.avg(value))


def steady_std(value: Column | str) -> Column:
    """Return the group's sample standard deviation: null if n < 2, exactly 0 for equal values."""
    return F.when(all_equal(value) & (F.count(value) > 1), 0.0).otherwise(
        F.stddev_samp(value)
    )


def moles_per_litre(value: Column, scale: Column | float) -> Column:
    """Convert a mixing ratio to mol/L. `scale` is the mole fraction of one unit."""
    return value * scale / MOLAR_VOLUME


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` iterates over an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]
