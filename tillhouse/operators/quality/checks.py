"""Building blocks for checks. Each is an aggregate, so any number of them share one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import PASS, pass_or_fail
from tillhouse.functions.numbers import or_zero, ratio

CHECK_TYPE = (
    "struct<name: string, status: string, observed: double, expectation: string>"
)


def _check(name: str, holds: Column, observed: Column, expectation: Column) -> Column:
    return F.struct(F.lit(name), pass_or_fail(holds), observed, expectation).cast(
        CHECK_TYPE
    )


def count_at_least(name: str, count: Column, minimum: int = 1) -> Column:
    return _check(name, count >= minimum, count, F.lit(f">= {minimum}"))


def count_equals(name: str, count: Column, expected: Column) -> Column:
    return _check(name, count == expected, count, F.concat(F.lit("== "), expected))


def rate_at_most(name: str, count: Column, total: Column, maximum: float) -> Column:
    """The exact rate decides; six places are reported. The rate among no rows is 0."""
    rate = or_zero(ratio(count, total))
    return _check(name, rate <= maximum, F.bround(rate, 6), F.lit(f"<= {maximum}"))


def _check_list(checks: Sequence[Column]) -> Column:
    return F.array(*checks).cast(f"array<{CHECK_TYPE}>")


def overall_status(checks: Sequence[Column]) -> Column:
    """`PASS` unless one of the checks fails."""
    return pass_or_fail(
        F.forall(_check_list(checks), lambda check: check["status"] == PASS)
    )


def run_checks(rows: DataFrame, checks: Sequence[Column]) -> DataFrame:
    """One row with the overall `status` and the list of `checks`."""
    return rows.agg(
        overall_status(checks).alias("status"), _check_list(checks).alias("checks")
    )
