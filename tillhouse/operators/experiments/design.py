"""What is fixed before an experiment starts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_column, clamp

CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)


@dataclass(frozen=True)
class ExperimentDesign:
    """The plan of a test. The defaults are those of the checkout banner experiment."""

    name: str = "checkout_reassurance_banner"
    seed: int = 20260910
    treatment_share: float = 0.5
    simulated_lift: float = 0.025
    alpha: float = 0.05
    mismatch_alpha: float = 0.01
    minimum_effect: float = 0.015
    power: float = 0.8

    def __post_init__(self) -> None:
        for name in (
            "treatment_share",
            "alpha",
            "mismatch_alpha",
            "minimum_effect",
            "power",
        ):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(f"{name} must lie strictly between 0 and 1")


DEFAULT_DESIGN = ExperimentDesign()


class MeasureRule(NamedTuple):
    """What stands in for a missing value of a measure, and the range that outliers are cut to."""

    fill: float
    low: float
    high: float

    def clean(self, value: Column) -> Column:
        number = F.nanvl(value.try_cast("double"), F.lit(None))
        return clamp(F.coalesce(number, F.lit(self.fill)), self.low, self.high)


MEASURE_RULES = {
    "payment_value": MeasureRule(fill=0, low=0, high=1000),
    "freight_value": MeasureRule(fill=0, low=0, high=300),
    "delivery_days": MeasureRule(fill=12, low=0, high=90),
}


def arm_name(treated: Column) -> Column:
    return F.when(treated, TREATMENT).otherwise(CONTROL)


def when_in_arm(arm: str, value: Column | str) -> Column:
    """The value in that arm's rows and null elsewhere, so that aggregates see only that arm."""
    return F.when(F.col("variant") == arm, as_column(value))
