"""Hypothesis tests as expressions over aggregated counts, so one job tests any number of groups."""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero, ratio

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12

PROPORTION_TEST_TYPE = """struct<
    control_rate: double, treatment_rate: double, absolute_lift: double, relative_lift: double,
    standard_error: double, z_score: double, p_value: double, ci_low: double, ci_high: double,
    significant: boolean>"""
SAMPLE_RATIO_TEST_TYPE = (
    "struct<chi_square: double, p_value: double, srm_detected: boolean>"
)

_ERFC_TERMS = 60
_ERFC_SERIES_LIMIT = 2.5


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _erfc(x: Column) -> Column:
    """Compute the complementary error function for x >= 0, which Spark does not provide.

    Uses Abramowitz and Stegun 7.1.6 (series) near zero and 7.1.14 (continued fraction) in the tail.
    """
    terms = F.sequence(F.lit(_ERFC_TERMS), F.lit(1))
    density = F.exp(-x * x) / math.sqrt(math.pi)
    series = F.aggregate(terms, F.lit(1.0), lambda acc, k: 1 + acc * x * x / (k + 0.5))
    continued_fraction = F.aggregate(terms, x, lambda acc, k: x + k / (2 * acc))
    return F.when(x < _ERFC_SERIES_LIMIT, 1 - 2 * x * density * series).otherwise(
        density / continued_fraction
    )


def _two_sided_p_value(z: Column) -> Column:
    return _bind(F.abs(z) / math.sqrt(2), _erfc)


def _zero_small_p_value(p_value: Column) -> Column:
    return _bind(p_value, lambda p: F.when(p < MIN_P_VALUE, 0.0).otherwise(p))


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value, P(|Z| > |z|), for a standard normal Z."""
    return _zero_small_p_value(_two_sided_p_value(z))


def upper_p_value(z: Column) -> Column:
    """Return the upper-tail p-value, P(Z > z), for a standard normal Z."""
    return _zero_small_p_value(
        _bind(
            _two_sided_p_value(z) / 2,
            lambda tail: F.when(z < 0, 1 - tail).otherwise(tail),
        )
    )


def critical_value(alpha: float) -> float:
    """Return the critical z-value for a two-sided test at significance level `alpha`."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    return -NormalDist().inv_cdf(alpha / 2)


def proportion_test(
    control_conversions: Column,
    control_users: Column,
    treatment_conversions: Column,
    treatment_users: Column,
    alpha: float,
) -> Column:
    """Run a two-sided, two-proportion z-test. Return a struct, or null if either arm is empty.

    The z-score uses the pooled standard error, valid under the null hypothesis. The reported
    standard error and confidence interval are unpooled. Invalid counts fail the query.
    """
    control_rate = ratio(control_conversions, control_users)
    treatment_rate = ratio(treatment_conversions, treatment_users)
    pooled_rate = ratio(
        control_conversions + treatment_conversions, control_users + treatment_users
    )

    def compute_standard_error(p_control: Column, p_treatment: Column) -> Column:
        return F.sqrt(
            ratio(p_control * (1 - p_control), control_users)
            + ratio(p_treatment * (1 - p_treatment), treatment_users)
        )

    lift = treatment_rate - control_rate
    standard_error = compute_standard_error(control_rate, treatment_rate)
    margin = standard_error * critical_value(alpha)
    z_score = or_zero(ratio(lift, compute_standard_error(pooled_rate, pooled_rate)))

    def build_result(p_value: Column) -> Column:
        return F.struct(
            control_rate.alias("control_rate"),
            treatment_rate.alias("treatment_rate"),
            lift.alias("absolute_lift"),
            or_zero(ratio(lift, control_rate)).alias("relative_lift"),
            standard_error.alias("standard_error"),
            z_score.alias("z_score"),
            p_value.alias("p_value"),
            (lift - margin).alias("ci_low"),
            (lift + margin).alias("ci_high"),
            (p_value < alpha).alias("significant"),
        )

    has_invalid_counts = ~control_conversions.between(0, control_users)
    has_invalid_counts |= ~treatment_conversions.between(0, treatment_users)
    return (
        F.when(
            has_invalid_counts,
            F.raise_error("Conversions must lie between 0 and the arm's size"),
        )
        .when(lift.isNotNull(), _bind(two_sided_p_value(z_score), build_result))
        .cast(PROPORTION_TEST_TYPE)
    )


def sample_ratio_test(
    control_users: Column, treatment_users: Column, treatment_share: float, alpha: float
) -> Column:
    """Run Pearson's chi-square test for sample ratio mismatch (SRM); null if there are no users.

    With two arms the statistic is the square of a binomial z-score, so the normal tail applies.
    """
    if not 0 < treatment_share < 1:
        raise ValueError(
            f"The planned share must lie strictly between 0 and 1: {treatment_share}"
        )
    total_users = control_users + treatment_users
    deviation = treatment_users - total_users * treatment_share
    chi_square = ratio(
        deviation * deviation, total_users * (treatment_share * (1 - treatment_share))
    )

    def build_result(p_value: Column) -> Column:
        return F.struct(
            chi_square.alias("chi_square"),
            p_value.alias("p_value"),
            (p_value < alpha).alias("srm_detected"),
        )

    return F.when(
        total_users > 0, _bind(two_sided_p_value(F.sqrt(chi_square)), build_result)
    )
