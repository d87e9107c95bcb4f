"""Category and seller performance: revenue growth, late deliveries and poor reviews.

Items and orders are pre-aggregated before the join to avoid a many-to-many fan-out. When an order
ID repeats on both sides, the aggregates are multiplied instead of producing every pair of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import growth, or_zero, ratio
from tillhouse.functions.orders import (
    is_delivered,
    on_time_flag,
    poor_review_flag,
    purchase_month_start,
)
from tillhouse.operators.facts import aggregate_reviews
from tillhouse.operators.keys import join_aggregate
from tillhouse.operators.tables import ShopTables
from tillhouse.sources.workspace import materialize

UNKNOWN_CATEGORY = "unknown"


def get_product_categories(tables: ShopTables) -> DataFrame:
    """Return each product's `category`, in English where a translation exists.

    If a product has multiple categories, the first in code-point order is used.
    """
    local_col = "product_category_name"
    english_col = "product_category_name_english"
    return (
        tables.frames["products"]
        .groupBy("product_id")
        .agg(F.min(local_col).alias(local_col))
        .join(tables["category_translation"], local_col, "left")
        .select("product_id", F.coalesce(english_col, local_col).alias("category"))
    )


def with_categories(tables: ShopTables) -> ShopTables:
    """Add the product `category` to each order item."""
    items = join_aggregate(
        tables.frames["order_items"], get_product_categories(tables), ["product_id"]
    )
    return tables.replacing(order_items=items.fillna({"category": UNKNOWN_CATEGORY}))


def _aggregate_delivered_sales(tables: ShopTables, group_cols: list[str]) -> DataFrame:
    """Aggregate revenue and delivery counts for delivered orders by group, order and purchase month."""
    items = tables.by("order_items", "order_id")
    orders = tables.by("shop_orders", "order_id")
    item_totals = items.groupBy(*group_cols, "order_id").agg(
        or_zero(F.sum("price")).alias("price")
    )
    delivered = (
        orders.filter(is_delivered() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id", purchase_month_start().alias("month_start"))
        .agg(
            F.count("*").alias("order_rows"),
            F.count(on_time_flag()).alias("deliveries"),
            F.count_if(on_time_flag() == 0).alias("late_deliveries"),
        )
    )
    sales = tables.join(
        item_totals, delivered, "order_id", "inner", rows_from=["order_items"]
    )
    return sales.withColumn("revenue", F.col("price") * F.col("order_rows"))


def compute_monthly_performance(tables: ShopTables, group_col: str) -> DataFrame:
    """Compute revenue growth, late rate and poor review rate by purchase month and an item column.

    An order counts once for each group in which it has items. Growth is measured against the
    previous calendar month, and is null if the group had no sales that month.
    """
    review_scores = aggregate_reviews(tables.by("reviews", "order_id"))
    sales = _aggregate_delivered_sales(tables, [group_col])
    sales_with_reviews = tables.join(
        sales, review_scores, "order_id", "left", rows_from=["order_items"]
    )
    order_rows = F.col("order_rows")
    reviewed_count = F.sum(F.when(F.col("review_score").isNotNull(), order_rows))
    monthly = sales_with_reviews.groupBy(group_col, "month_start").agg(
        F.sum(order_rows).alias("orders"),
        F.sum("revenue").alias("item_revenue"),
        ratio(F.sum("late_deliveries"), F.sum("deliveries")).alias("late_rate"),
        ratio(F.sum(poor_review_flag() * order_rows), reviewed_count).alias(
            "poor_review_rate"
        ),
    )
    month_window = Window.partitionBy(group_col).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    previous_revenue = F.when(is_consecutive, F.lag("item_revenue").over(month_window))
    return monthly.select(
        group_col,
        "month_start",
        "orders",
        "item_revenue",
        growth(F.col("item_revenue"), previous_revenue).alias("growth"),
        "late_rate",
        "poor_review_rate",
    )


def top_growing_sellers(
    tables: ShopTables, base_year: int, current_year: int, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` sellers per category by revenue increase between two purchase years."""

    def sum_revenue_for_year(year: int) -> Column:
        return or_zero(F.sum(F.when(F.year("month_start") == year, F.col("revenue"))))

    changes = materialize(
        _aggregate_delivered_sales(with_categories(tables), ["category", "seller_id"])
        .filter(
            F.isnotnull("seller_id")
            & F.year("month_start").isin(base_year, current_year)
        )
        .groupBy("category", "seller_id")
        .agg(
            sum_revenue_for_year(base_year).alias("base_revenue"),
            sum_revenue_for_year(current_year).alias("current_revenue"),
        )
        .withColumn("revenue_change", F.col("current_revenue") - F.col("base_revenue")),
        "revenue-changes",
    )
    # Avoid a second window for totals: with only the ranking window, each task shuffles just its top rows.
    totals = changes.groupBy("category").agg(
        F.sum("revenue_change").alias("category_change")
    )
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("revenue_change"), "seller_id"
    )
    ranked = changes.select(
        F.row_number().over(rank_window).alias("position"), *changes.columns
    )
    return ranked.filter(F.col("position") <= top_n).join(totals, "category")
