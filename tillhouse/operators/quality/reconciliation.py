"""Reconcile monetary amounts across layers to explain why dashboards show different totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.orders import is_delivered, month_label, purchase_month_start
from tillhouse.operators.columns import INGESTED_AT, quoted, union_all
from tillhouse.operators.tables import ShopTables

# For each source table, a mapping from fact measure to source column.
_SOURCE_AMOUNTS = {
    "order_items": {"item_revenue": "price", "freight_value": "freight_value"},
    "payments": {"payment_value": "payment_value"},
}

# The column summed to produce each stored table's control total.
CONTROL_AMOUNTS = {
    "order_items": "price",
    "payments": "payment_value",
    "fact_orders": "payment_value",
    "daily_sales_kpis": "revenue",
    "seller_performance": "item_revenue",
    "customer_rfm": "monetary_value",
}


def _compute_weighted_totals(
    df: DataFrame, measures: list[str], **weights: Column
) -> DataFrame:
    """Compute weighted sums, with one row per measure and one column per weight."""
    totals = [
        F.struct(
            F.lit(measure).alias("measure"),
            *[
                or_zero(F.sum(F.col(measure) * weight)).alias(name)
                for name, weight in weights.items()
            ],
        )
        for measure in measures
    ]
    return df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def revenue_reconciliation(
    tables: ShopTables, fact: DataFrame, seller_mart: DataFrame
) -> DataFrame:
    """Compare the raw, deduplicated, orphan, fact and seller mart totals of each monetary measure.

    `fan_out` is the amount that conflicting order or customer versions add to the fact. It should be 0.
    """
    order_ids = (
        tables.frames["shop_orders"]
        .select("order_id", F.lit(True).alias("known"))
        .distinct()
    )
    unit_weight, measures, totals = F.lit(1), [], []
    for table, amounts in _SOURCE_AMOUNTS.items():
        raw_df = tables.raw_by(table, "order_id").drop(INGESTED_AT)
        distinct_rows = raw_df.groupBy(*map(quoted, raw_df.columns)).agg(
            F.count("*").alias("copies")
        )
        measure_columns = [
            F.col(column).alias(measure) for measure, column in amounts.items()
        ]
        amounts_df = distinct_rows.select("order_id", "copies", *measure_columns)
        measures += amounts
        totals.append(
            _compute_weighted_totals(
                tables.join(
                    amounts_df, order_ids, "order_id", "left", rows_from=[table]
                ),
                list(amounts),
                raw_total=F.col("copies"),
                silver_total=unit_weight,
                orphan_total=F.col("known").isNull().cast("int"),
            )
        )
    totals += [
        _compute_weighted_totals(
            fact,
            measures,
            fact_total=unit_weight,
            delivered_total=is_delivered().cast("int"),
        ),
        _compute_weighted_totals(
            seller_mart,
            list(_SOURCE_AMOUNTS["order_items"]),
            seller_mart_total=unit_weight,
        ),
    ]
    stages = (
        "raw_total",
        "silver_total",
        "orphan_total",
        "fact_total",
        "delivered_total",
    )
    fan_out = F.sum("fact_total") + F.sum("orphan_total") - F.sum("silver_total")
    return (
        union_all(totals)
        .groupBy("measure")
        .agg(
            *[F.sum(stage).alias(stage) for stage in stages],
            fan_out.alias("fan_out"),
            F.sum("seller_mart_total").alias("seller_mart_total"),
        )
    )


def compute_control_totals(layer: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's row count and the sum of its control amount column, if it has one."""

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        amount = (
            F.sum(CONTROL_AMOUNTS[name]) if name in CONTROL_AMOUNTS else F.lit(None)
        )
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            amount.cast("decimal(38,2)").alias("amount"),
        )

    return union_all(compute_table_totals(name, df) for name, df in tables.items())


def compute_partition_totals(fact: DataFrame) -> DataFrame:
    """Compute row counts and amounts per monthly fact partition, including the null-date partition."""
    return (
        fact.groupBy(purchase_month_start().alias("month"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(is_delivered()).alias("delivered_rows"),
            F.sum("item_revenue").alias("item_revenue"),
            F.sum("payment_value").alias("payment_value"),
        )
        .select(month_label("month").alias("partition_label"), "*")
        .drop("month")
    )


def payment_gaps(fact: DataFrame) -> DataFrame:
    """Summarize orders by purchase month and settlement status (payments vs. items plus freight).

    Sales dashboards sum payments and seller dashboards sum prices; `gap` shows the discrepancy.
    """
    billed = F.col("item_revenue") + F.col("freight_value")
    paid = F.col("payment_value")
    settlement = (
        F.when(F.col("item_count") == 0, "no_items")
        .when(paid == billed, "settled")
        .when(paid == 0, "unpaid")
        .when(paid < billed, "underpaid")
        .otherwise("overpaid")
    )
    group_by = [
        purchase_month_start().alias("month_start"),
        settlement.alias("settlement"),
    ]
    return fact.groupBy(*group_by).agg(
        F.count("*").alias("orders"),
        F.sum(billed).alias("billed"),
        F.sum(paid).alias("paid"),
        F.sum(paid - billed).alias("gap"),
    )
