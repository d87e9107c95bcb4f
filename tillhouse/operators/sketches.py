"""Bounded-size sketches for approximating metrics that are too expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.orders import is_delivered, purchase_month_start
from tillhouse.operators.measures import aggregate_grains

CUSTOMER_GRAINS = {
    "month_state": ("month_start", "customer_state"),
    "month": ("month_start",),
    "state": ("customer_state",),
    "total": (),
}

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_PROFILED_MEASURES = ("payment_value", "freight_value", "delivery_days")


def build_customer_sketches(fact: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of non-null customer ids per purchase month and state.

    At the default precision a sketch takes at most 16 KB and has a standard error below 1%.
    """
    # Hash the id first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_unique_id"), precision)
    return (
        fact.filter(F.isnotnull("customer_unique_id"))
        .groupBy(purchase_month_start().alias("month_start"), "customer_state")
        .agg(F.count("*").alias("fact_rows"), sketch.alias("sketch"))
    )


def estimate_customers(
    sketches: DataFrame, grains: Mapping[str, Sequence[str]] = CUSTOMER_GRAINS
) -> DataFrame:
    """Estimate distinct customers at each grain using only `build_customer_sketches` output."""
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    aggregates = [
        F.sum("fact_rows").alias("fact_rows"),
        customer_count.alias("customers"),
    ]
    return aggregate_grains(sketches, grains, aggregates)


def estimate_order_percentiles(
    fact: DataFrame,
    group_by: Sequence[str] = ("customer_state",),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate p50, p90 and p99 of payment, freight and delivery days (rank error up to 1/accuracy)."""
    measures = [F.col(name).cast("double").alias(name) for name in _PROFILED_MEASURES]
    quantiles = F.percentile_approx("value", list(_PERCENTILES.values()), accuracy)
    return (
        fact.filter(is_delivered())
        .unpivot(list(group_by), measures, "measure", "value")
        .filter(F.isnotnull("value"))
        .groupBy(*group_by, "measure")
        .agg(
            F.count("*").alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_PERCENTILES)],
        )
    )
