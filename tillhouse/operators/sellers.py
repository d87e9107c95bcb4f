"""The seller mart and seller reports.

These are built from order items rather than the order fact, because an order can have multiple
sellers and each is credited only with its own line items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import correlation, rounded_mean
from tillhouse.operators.facts import aggregate_reviews
from tillhouse.operators.tables import ShopTables
from tillhouse.sources.schemas import SELLERS


def aggregate_seller_orders(items: DataFrame) -> DataFrame:
    """Sum line item price and freight per seller and order."""
    return items.groupBy("seller_id", "order_id").agg(
        F.sum("price").alias("item_revenue"),
        F.sum("freight_value").alias("freight_value"),
    )


def seller_performance(tables: ShopTables) -> DataFrame:
    """Compute orders, revenue, freight and mean review score per seller with sales, across all statuses.

    Locations are joined after aggregating to one row per seller, which avoids skew. A seller
    listed with two locations shows its full totals under both.
    """
    seller_orders = aggregate_seller_orders(tables.by("order_items", "order_id"))
    review_scores = aggregate_reviews(tables.by("reviews", "order_id"))
    scored_orders = tables.join(
        seller_orders, review_scores, "order_id", "left", rows_from=["order_items"]
    )
    aggregates = {
        "orders": F.count("order_id"),
        "item_revenue": F.sum("item_revenue"),
        "freight_value": F.sum("freight_value"),
        "average_review_score": rounded_mean(F.col("review_score"), 2),
    }
    totals = scored_orders.groupBy("seller_id").agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    locations = tables.frames["sellers"].select(*SELLERS.columns).distinct()
    return totals.join(locations, "seller_id", "left").select(
        *SELLERS.columns, *aggregates
    )


def _revenue_sort_order() -> list[Column]:
    return [F.desc_nulls_last("item_revenue"), *map(F.asc_nulls_first, SELLERS.columns)]


def sort_sellers_by_revenue(mart: DataFrame) -> DataFrame:
    """Sort the seller mart by descending revenue, breaking ties by id and location."""
    return mart.orderBy(*_revenue_sort_order())


def top_sellers(mart: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` sellers by revenue. A per-partition top-N avoids a global sort."""
    position = F.row_number().over(Window.orderBy(*_revenue_sort_order()))
    return (
        sort_sellers_by_revenue(mart)
        .limit(limit)
        .select(
            position.alias("position"),
            *SELLERS.columns,
            "item_revenue",
            "average_review_score",
        )
    )


def seller_state_summary(mart: DataFrame) -> DataFrame:
    """Aggregate the seller mart by state, including the correlation of revenue and review score."""
    score = F.col("average_review_score")
    return mart.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("item_revenue").alias("item_revenue"),
        F.sum("freight_value").alias("freight_value"),
        F.avg(score).alias("average_review_score"),
        correlation(F.col("item_revenue"), score).alias("revenue_score_correlation"),
    )
