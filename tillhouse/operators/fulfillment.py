"""Seller fulfillment metrics: carrier handover reliability and delivery time.

A shipment is one seller's items for an order row. Its deadline is their earliest shipping limit date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero, ratio
from tillhouse.functions.orders import delivery_days, on_time_flag
from tillhouse.operators.columns import union_all
from tillhouse.operators.tables import ShopTables

_HANDOVER_COLUMN = "order_delivered_carrier_date"
_COUNT_COLUMNS = ("shipments", "handovers", "late_handovers", "deliveries", "on_time")


def seller_fulfillment(tables: ShopTables) -> DataFrame:
    """Compute the late handover rate, on-time delivery rate and median delivery time per seller.

    The median is exact. It is computed from a histogram of whole days, so memory use does not grow
    with a seller's shipment count.
    """
    counts_by_duration = (
        _count_shipments(tables)
        .groupBy("seller_id", "days")
        .agg(*[or_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS])
    )
    seller_metrics = counts_by_duration.groupBy("seller_id").agg(
        F.sum("shipments").alias("shipments"),
        ratio(F.sum("late_handovers"), F.sum("handovers")).alias("late_handover_rate"),
        ratio(F.sum("on_time"), F.sum("deliveries")).alias("on_time_delivery_rate"),
        F.percentile("days", 0.5, F.col("shipments")).alias("median_delivery_days"),
    )
    return seller_metrics.filter(F.col("shipments") > 0)


def _count_shipments(tables: ShopTables) -> DataFrame:
    """Return partial counts (`_COUNT_COLUMNS`) to be summed by seller and delivery `days`.

    Normally each deadline is joined to its order's handover time. If `order_id` may be skewed, that
    join would fan out to every row and seller of a hot order, so handovers are counted separately.
    """
    deadlines = (
        tables.raw_by("order_items", "order_id")
        .filter(F.isnotnull("seller_id"))
        .groupBy("seller_id", "order_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    orders = tables.by("shop_orders", "order_id")
    few_rows_per_order = tables.is_even("shop_orders", "order_id")
    handover_time = F.when(F.lit(few_rows_per_order), F.col(_HANDOVER_COLUMN)).alias(
        "handed_over"
    )
    outcomes = orders.groupBy(
        "order_id", handover_time, delivery_days().alias("days")
    ).agg(
        F.count("*").alias("shipments"),
        F.count(on_time_flag()).alias("deliveries"),
        F.sum(on_time_flag()).alias("on_time"),
    )
    is_late = F.col("handed_over") > F.col("deadline")
    counts = (
        tables.join(deadlines, outcomes, "order_id", "inner", rows_from=["order_items"])
        .withColumn("handovers", F.when(is_late.isNotNull(), F.col("shipments")))
        .withColumn("late_handovers", F.when(is_late, F.col("shipments")))
    )
    return (
        counts
        if few_rows_per_order
        else union_all([counts, _count_handovers_by_rank(deadlines, orders)])
    )


def _count_handovers_by_rank(deadlines: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the order's total and late handovers for each deadline.

    Deadlines and handovers are unioned into one event timeline per order. Late handovers are a
    running total in descending time order, bucketed by day.
    """
    deadline_events = deadlines.select(
        "order_id", "seller_id", F.col("deadline").alias("at"), F.lit(0).alias("count")
    )
    handover_events = orders.groupBy(
        "order_id", F.col(_HANDOVER_COLUMN).alias("at")
    ).count()
    events = (
        union_all([deadline_events, handover_events])
        .filter(F.isnotnull("at"))
        .withColumn("day", F.to_date("at"))
    )

    order_window = Window.partitionBy("order_id")
    daily_counts = (
        events.groupBy("order_id", "day")
        .agg(F.sum("count").alias("count"))
        .select(
            "order_id",
            "day",
            F.sum("count").over(order_window).alias("handovers"),
            (
                F.sum("count").over(order_window.orderBy(F.desc("day")))
                - F.col("count")
            ).alias("on_later_days"),
        )
    )
    # Deadlines sort first on timestamp ties, so a handover exactly at the deadline is not counted as late.
    intraday_window = Window.partitionBy("order_id", "day").orderBy(
        F.desc("at"), "count"
    )
    late_count = F.col("on_later_days") + F.sum("count").over(intraday_window)
    events_with_counts = events.join(daily_counts, ["order_id", "day"]).withColumn(
        "late_handovers", late_count
    )
    return events_with_counts.filter(F.isnotnull("seller_id")).select(
        "seller_id", "handovers", "late_handovers"
    )
