"""The order fact table: orders enriched with customer, item, payment, review and delivery data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.orders import (
    delivery_days,
    on_time_flag,
    partition_month_start,
    purchase_date,
)
from tillhouse.operators.columns import TRANSFORMED_AT, union_all
from tillhouse.operators.keys import join_aggregate
from tillhouse.operators.tables import ShopTables
from tillhouse.sources.schemas import CUSTOMERS, MONEY_TYPE, ORDER_FACT, ORDERS

ORDER_CHILD_TABLES = ("order_items", "payments", "reviews")

# Maps each source table to the key it is first grouped or joined on.
FIRST_JOIN_KEYS = {
    "shop_orders": "customer_id",
    "customers": "customer_id",
    **dict.fromkeys(ORDER_CHILD_TABLES, "order_id"),
}
FACT_SOURCES = tuple(FIRST_JOIN_KEYS)
FACT_PARTITIONS = ("purchase_year", "purchase_month")
FACT_AMOUNTS = ("item_revenue", "freight_value", "payment_value")
_ITEM_COUNTS = ("item_count", "distinct_products", "seller_count")

COMPACT_FACT_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    *FACT_PARTITIONS,
    *FACT_AMOUNTS,
    "item_count",
    "seller_count",
    "review_score",
    "delivered_on_time",
    "delivery_days",
)


def aggregate_items(items: DataFrame) -> DataFrame:
    """Aggregate revenue, freight and the item, product and seller counts per order."""
    items_by_order = items.groupBy("order_id")
    totals = items_by_order.agg(
        F.sum("price").alias("item_revenue"),
        F.sum("freight_value").alias("freight_value"),
        F.count("*").alias("item_count"),
        F.count_distinct("product_id").alias("distinct_products"),
    )
    # For two distinct counts in one aggregate, Spark would triple the rows and shuffle them again.
    seller_counts = items_by_order.agg(
        F.count_distinct("seller_id").alias("seller_count")
    )
    return totals.join(seller_counts, "order_id", "left")


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate the total paid, maximum installments and sorted distinct payment types per order."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.array_join(F.sort_array(F.collect_set("payment_type")), ",").alias(
            "payment_types"
        ),
    )


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Compute the mean review score per order."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def _with_customers(tables: ShopTables) -> DataFrame:
    """Left-join orders to their customer records."""
    orders = tables.by("shop_orders", "customer_id").select(*ORDERS.columns)
    customers = tables.by("customers", "customer_id").select(*CUSTOMERS.columns)
    if tables.is_even("customers", "customer_id"):
        return tables.join(
            orders, customers, "customer_id", "left", rows_from=["shop_orders"]
        )
    # Spark can split a hot key on the right of an inner join, but not of a left join.
    customer_ids = customers.select("customer_id").distinct()
    unmatched_orders = join_aggregate(
        orders, customer_ids, ["customer_id"], "left_anti"
    )
    return union_all(
        [join_aggregate(orders, customers, ["customer_id"], "inner"), unmatched_orders]
    )


def _enrich_orders(tables: ShopTables) -> DataFrame:
    """Join orders to their customers and child table aggregates, and add derived columns.

    Child tables are pre-aggregated to one row per order to avoid join fan-out. This also lets Spark
    skip a child table entirely when a query uses none of its columns.
    """
    enriched = _with_customers(tables)
    # A customer id with very many records also skews `order_id` after the join.
    skew_sources = (
        ["shop_orders"] if tables.is_even("customers", "customer_id") else ["customers"]
    )
    for rollup in (
        aggregate_items(tables.by("order_items", "order_id")),
        aggregate_payments(tables.by("payments", "order_id")),
        aggregate_reviews(tables.by("reviews", "order_id")),
    ):
        enriched = tables.join(
            enriched, rollup, "order_id", "left", rows_from=skew_sources
        )
    return enriched.withColumns(
        {
            "purchase_year": F.year(purchase_date()),
            "purchase_month": F.month(purchase_date()),
            "delivered_on_time": on_time_flag(),
            "delivery_days": delivery_days(),
            **{amount: or_zero(amount).cast(MONEY_TYPE) for amount in FACT_AMOUNTS},
        }
    )


def order_fact(tables: ShopTables) -> DataFrame:
    """Build one fact row per order of any status from the deduplicated `FACT_SOURCES`.

    Conflicting versions of an order or customer are not resolved here. They produce multiple rows,
    which the quality gate then blocks from being published.
    """
    counts = {name: or_zero(name) for name in _ITEM_COUNTS}
    return _enrich_orders(tables).withColumns(counts).select(*ORDER_FACT.columns)


def build_compact_order_fact(tables: ShopTables) -> DataFrame:
    """Build the order fact with only `COMPACT_FACT_COLUMNS`. Counts are null for an order without items."""
    return _enrich_orders(tables).select(*COMPACT_FACT_COLUMNS)


def reporting_fact(fact: DataFrame) -> DataFrame:
    """Prepare the fact for BI tools: cast amounts to a currency type and add a date dimension join key."""
    return fact.drop(TRANSFORMED_AT).withColumns(
        {
            **{amount: F.col(amount).cast("decimal(19,4)") for amount in FACT_AMOUNTS},
            "delivered_on_time": F.col("delivered_on_time").cast("long"),
            "order_purchase_date": purchase_date(),
        }
    )


def purchased_between(start: date, end: date) -> Column:
    """Return an inclusive purchase date filter that enables partition pruning on a stored fact table."""
    partition_filter = partition_month_start().between(start.replace(day=1), end)
    return partition_filter & purchase_date().between(start, end)
