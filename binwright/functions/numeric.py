"""Helpers for clamping, rounding and comparing numeric columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from binwright.functions.columns import ColumnOrName, as_column


def clamp(
    value: ColumnOrName, lower: Column | float = 0.0, upper: Column | float = 1.0
) -> Column:
    """Clamp a value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def clamp_min(value: ColumnOrName, lower: float) -> Column:
    """Clamp a value to a lower bound, preserving nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).otherwise(value)


def finite_or_zero(value: ColumnOrName) -> Column:
    """Return the value as a double, replacing null, NaN and infinite values with 0."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value).otherwise(0.0)


def round_half_up(value: ColumnOrName, digits: int = 4) -> Column:
    """Round half up for display, treating values within 1e-10 of a midpoint as ties.

    The tolerance prevents summation order from changing how a mean at an exact midpoint is rounded.
    """
    scale = 10.0**digits
    return _normalize_negative_zero(
        F.rint(as_column(value) * scale + 1e-10 * scale) / scale
    )


def comparable(value: ColumnOrName) -> Column:
    """Round to nine decimal places so that floating-point error does not affect rankings or threshold checks."""
    return F.rint(as_column(value) * 1e9) / 1e9


def is_below(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether a value, rounded to nine decimal places, is strictly below the threshold."""
    return comparable(value) < threshold


def is_above(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether a value, rounded to nine decimal places, is strictly above the threshold."""
    return comparable(value) > threshold


def asc_rounded(value: ColumnOrName) -> Column:
    """Build an ascending sort key, rounded to nine decimal places, with nulls last."""
    return F.coalesce(_normalize_negative_zero(comparable(value)), F.lit(math.inf))


def desc_rounded(value: ColumnOrName) -> Column:
    """Build an ascending sort key, rounded to nine decimal places, with the highest values first and nulls last."""
    return F.coalesce(0.0 - comparable(value), F.lit(math.inf))


def spread(value: ColumnOrName) -> Column:
    """Compute a group's sample standard deviation, returning 0 for a single value."""
    return F.coalesce(F.stddev_samp(value), F.lit(0.0))


def _normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0."""
    return value + 0.0
