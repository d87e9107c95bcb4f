"""Pass/fail status labels and reason lists for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"


def pass_or_fail(condition: Column) -> Column:
    """Return `PASS` if the condition is true, or `FAIL` if it is false or null."""
    return F.when(condition, PASS).otherwise(FAIL)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of true conditions with commas, in input order; empty if none are true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
