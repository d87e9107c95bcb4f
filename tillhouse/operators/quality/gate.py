"""The checks that an order fact must pass before it is published, and views for investigating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero, ratio
from tillhouse.functions.orders import month_label, purchase_month_start
from tillhouse.operators.columns import union_all
from tillhouse.operators.facts import FACT_AMOUNTS
from tillhouse.operators.keys import join_aggregate
from tillhouse.operators.quality.checks import (
    count_at_least,
    count_equals,
    overall_status,
    rate_at_most,
    run_checks,
)
from tillhouse.operators.tables import ShopTables
from tillhouse.sources.workspace import materialize

# The largest share of fact rows that the gate tolerates for each defect.
MAXIMUM_RATES = {
    "duplicate_order_rate": 0.0,
    "negative_amount_rate": 0.0,
    "missing_customer_rate": 0.001,
}


def has_negative_amount() -> Column:
    """Whether one of the order's totals is negative. A rebate within a positive total is fine."""
    return F.least(*FACT_AMOUNTS) < 0


def is_customer_missing() -> Column:
    return F.col("customer_unique_id").isNull()


def _compute_gate_counts(tables: ShopTables, fact: DataFrame, *by: Column) -> DataFrame:
    """Counts that only need adding up: order rows, fact rows, and the numerator of each rate.

    An order id with several fact rows is one duplicate, however many rows it has.
    """
    per_order = fact.groupBy(*by, "order_id").agg(
        F.count("*").alias("fact_rows"),
        (F.count("*") > 1).cast("long").alias("duplicate_order_rate"),
        F.count_if(has_negative_amount()).alias("negative_amount_rate"),
        F.count_if(is_customer_missing()).alias("missing_customer_rate"),
    )
    # Asked for as the fact asks for them, the orders are shuffled only once for both.
    orders = tables.by("shop_orders", "customer_id")
    return union_all(
        [per_order, orders.groupBy(*by).agg(F.count("*").alias("order_rows"))]
    )


def _sum_or_zero(tally: str) -> Column:
    return or_zero(F.sum(tally))


def _gate_checks() -> list[Column]:
    order_rows = _sum_or_zero("order_rows")
    fact_rows = _sum_or_zero("fact_rows")
    return [
        count_at_least("source_order_count", order_rows),
        count_equals("fact_matches_orders", fact_rows, order_rows),
        *[
            rate_at_most(name, _sum_or_zero(name), fact_rows, most)
            for name, most in MAXIMUM_RATES.items()
        ],
    ]


def evaluate_gate(tables: ShopTables, fact: DataFrame) -> DataFrame:
    """One row with the gate's `status` and its five `checks`, from one pass over each input."""
    return run_checks(_compute_gate_counts(tables, fact), _gate_checks())


def evaluate_gate_by(
    tables: ShopTables, fact: DataFrame, group: Column, groups: DataFrame
) -> DataFrame:
    """The five checks, a row each, for every one of `groups`: a column of the values of `group`."""
    (name,) = groups.columns
    tallies = union_all([_compute_gate_counts(tables, fact, group.alias(name)), groups])
    return (
        tallies.groupBy(name)
        .agg(F.array(*_gate_checks()).alias("checks"))
        .select(name, F.inline("checks"))
    )


def partition_health(tables: ShopTables, fact: DataFrame) -> DataFrame:
    """The gate applied to each purchase month on its own, with unrounded rates."""
    return (
        _compute_gate_counts(tables, fact, purchase_month_start().alias("month"))
        .groupBy("month")
        .agg(
            month_label("month").alias("partition_label"),
            _sum_or_zero("order_rows").alias("order_rows"),
            _sum_or_zero("fact_rows").alias("fact_rows"),
            *[
                ratio(_sum_or_zero(name), _sum_or_zero("fact_rows")).alias(name)
                for name in MAXIMUM_RATES
            ],
            overall_status(_gate_checks()).alias("status"),
        )
        .drop("month")
    )


def find_invalid_orders(fact: DataFrame) -> DataFrame:
    """The fact rows that count against the gate, with a flag for each defect."""
    shown = ["order_id", "customer_unique_id", "customer_city", *FACT_AMOUNTS]
    rows = materialize(fact.select(*shown), "gate-candidates")
    repeated = rows.groupBy("order_id").count().filter(F.col("count") > 1)
    flags = {
        "duplicate_order": F.col("count").isNotNull(),
        "negative_amount": has_negative_amount(),
        "missing_customer": is_customer_missing(),
    }
    flagged = join_aggregate(rows, repeated, ["order_id"]).withColumns(flags)
    return flagged.filter(F.greatest(*flags)).select(*shown, *flags)


def profile_partitions(fact: DataFrame) -> DataFrame:
    """Figures per month and order status by which to judge a freshly published partition."""
    return fact.groupBy(
        month_label("order_purchase_timestamp").alias("partition_label"), "order_status"
    ).agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if(is_customer_missing()).alias("missing_customers"),
        F.sum("payment_value").alias("revenue"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
