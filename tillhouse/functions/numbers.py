"""Ratios, rounding and statistical moments with well-defined edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def growth(current: Column, previous: Column) -> Column:
    """Return the relative change, or null if the previous value is zero or null."""
    return ratio(current - previous, previous)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers or decimals using exact arithmetic, truncating toward zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two counts or amounts, rounding half away from zero; null if the denominator is zero.

    Monetary averages often fall exactly on half a cent. Doubles miss those ties and Spark's decimal
    division would cause double rounding, so the quotient is computed in integer half units instead.
    """
    scale = 10**places
    half_units = integer_divide(
        numerator.cast("decimal(30,2)") * (2 * scale),
        F.when(denominator != 0, denominator),
    )
    return (half_units - integer_divide(half_units, 2)) / scale


def rounded_mean(value: Column, places: int) -> Column:
    """Compute the group mean of fractions stored as doubles (e.g. 11/3), rounding half away from zero.

    Summing as decimals makes the result independent of row order. The first rounding removes
    floating-point representation error, so exact ties are rounded correctly.
    """
    return F.round(F.round(F.avg(value.cast("decimal(25,15)")), 13), places).cast(
        "double"
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to [low, high] and return it as a double."""
    return F.least(
        F.greatest(value.cast("double"), F.lit(float(low))), F.lit(float(high))
    )


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values; null if it has no non-null values."""
    return F.min(value) < F.max(value)


def sample_variance(value: Column) -> Column:
    """Compute a group's sample variance (divisor n-1); null for fewer than two values.

    Merging partial variances introduces floating-point error, so constant groups are detected by
    comparing min and max and return exactly zero.
    """
    return F.var_samp(value) * has_multiple_values(value).cast("int")


def correlation(left: Column, right: Column) -> Column:
    """Compute Pearson's r over a group's non-null pairs; null if either column is constant."""
    both_not_null = left.isNotNull() & right.isNotNull()
    x = F.when(both_not_null, left.cast("double"))
    y = F.when(both_not_null, right.cast("double"))
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
