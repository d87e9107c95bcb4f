"""Change data capture (CDC): merge a change feed into a table and find stale partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.orders import month_label, purchase_date, purchase_month_start
from tillhouse.operators.keys import max_row_per_key, join_aggregate
from tillhouse.operators.tables import ShopTables
from tillhouse.sources.schemas import ORDERS, REVIEWS

# Sort columns for deduplicating reviews; the version with the highest values is kept.
REVIEW_PRECEDENCE = (
    "review_answer_timestamp",
    "order_id",
    "review_score",
    "review_creation_date",
    "review_comment_message",
)


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order by log position, not by commit or arrival time."""
    return max_row_per_key(changes, ["order_id"], ["change_id"])


def merge_order_changes(tables: ShopTables, changes: DataFrame) -> DataFrame:
    """Apply each order's latest change as an upsert or delete, superseding all its stored rows.

    The merge is idempotent: replayed feeds and redelivered changes have no further effect.
    """
    orders = tables.by("shop_orders", "order_id").select(*ORDERS.columns)
    changed_ids = changes.select("order_id").distinct()
    unchanged = tables.join(
        orders, changed_ids, "order_id", "left_anti", rows_from=["shop_orders"]
    )
    upserts = latest_changes(changes).filter(~is_delete()).select(*ORDERS.columns)
    return unchanged.unionByName(upserts)


def with_changes_merged(tables: ShopTables) -> ShopTables:
    """Return a copy of `tables` with `order_changes` merged into the orders."""
    merged = tables.replacing(
        shop_orders=merge_order_changes(tables, tables.frames["order_changes"])
    )
    unskewed_keys = tables.even_keys
    if not tables.is_even("order_changes", "customer_id"):
        unskewed_keys -= {("shop_orders", "customer_id")}
    return ShopTables(
        merged.frames, tables.with_repeats - {"shop_orders"}, unskewed_keys
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the most recently answered version of each review, regardless of how loads were batched."""
    return max_row_per_key(reviews, REVIEWS.key, REVIEW_PRECEDENCE)


def get_affected_dates(stored_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct purchase dates of changed orders before and after the merge, including null.

    `stored_orders` is the orders table or order fact table before the merge.
    """
    order_date = purchase_date().alias("order_date")
    before = join_aggregate(
        stored_orders, changes.select("order_id").distinct(), ["order_id"], "left_semi"
    )
    after = latest_changes(
        changes.select("order_id", "change_id", "change_type", order_date)
    )
    return (
        before.select(order_date)
        .union(after.filter(~is_delete()).select("order_date"))
        .distinct()
    )


def get_partition_progress(
    orders: DataFrame, recorded_partitions: DataFrame
) -> DataFrame:
    """Label each month `processed`, `pending` (has orders, not recorded) or `vanished` (recorded, no orders)."""
    current_counts = (
        orders.groupBy(purchase_month_start().alias("month"))
        .agg(F.count("*").alias("current_rows"))
        .filter(F.isnotnull("month"))
        .withColumn("partition_label", month_label("month"))
    )
    status = (
        F.when(F.col("recorded").isNull(), "pending")
        .when(F.col("current_rows").isNull(), "vanished")
        .otherwise("processed")
    )
    months = current_counts.join(
        recorded_partitions.withColumn("recorded", F.lit(True)),
        "partition_label",
        "full",
    )
    return months.select(
        "partition_label",
        status.alias("status"),
        or_zero("current_rows").alias("current_rows"),
    )


def stale_partitions(tables: ShopTables, changes: DataFrame) -> DataFrame:
    """Count the distinct order rows that the change feed invalidates and adds per purchase month.

    Only an order's latest change can differ from its stored rows, so a single join on the order id
    replaces a full row-by-row table diff.
    """
    order_struct = F.struct(*ORDERS.columns)
    latest = latest_changes(changes).select(
        "order_id", "change_id", F.when(~is_delete(), order_struct).alias("fed")
    )
    stored_orders = tables.by("shop_orders", "order_id").select(
        "order_id", order_struct.alias("kept")
    )
    joined = tables.join(
        stored_orders, latest, "order_id", "left", rows_from=["shop_orders"]
    )
    has_change = F.col("change_id").isNotNull()
    is_noop = has_change & F.col("kept").eqNullSafe(F.col("fed"))
    stored_counts = (
        joined.select("kept.order_purchase_timestamp", "*")
        .groupBy(purchase_month_start().alias("month"))
        .agg(
            F.count("*").alias("stored"),
            F.count_if(has_change & ~is_noop).alias("outdated"),
            # Subtract no-op updates, because `upsert_counts` counts every upsert as new.
            (-F.count_if(is_noop)).alias("new"),
        )
    )
    upsert_counts = (
        latest.filter(F.col("fed").isNotNull())
        .select("fed.*")
        .groupBy(purchase_month_start().alias("month"))
        .agg(F.count("*").alias("new"))
    )
    stored_rows, outdated_rows, new_rows = (
        or_zero(F.sum(name)) for name in ("stored", "outdated", "new")
    )
    return (
        stored_counts.unionByName(upsert_counts, allowMissingColumns=True)
        .groupBy(month_label("month").alias("partition_label"))
        .agg(
            stored_rows.alias("stored_rows"),
            (stored_rows - outdated_rows + new_rows).alias("current_rows"),
            outdated_rows.alias("outdated_rows"),
            new_rows.alias("new_rows"),
            (outdated_rows + new_rows > 0).alias("stale"),
        )
    )
