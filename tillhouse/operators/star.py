"""A star schema for BI tools: an item-level sales fact whose dimension joins never drop or duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.orders import purchase_date
from tillhouse.operators.columns import union_all
from tillhouse.operators.facts import FACT_PARTITIONS

UNKNOWN = "unknown"
SALES = "fact_sales"
DATES = "dim_date"
SELLERS = "dim_seller"
PRODUCTS = "dim_product"
CUSTOMERS = "dim_customer"

# Each dimension's natural key in the sources, and the surrogate key that the sales fact references.
_DIMENSION_KEYS = {
    SELLERS: ("seller_id", "seller_key"),
    PRODUCTS: ("product_id", "product_key"),
    CUSTOMERS: ("customer_unique_id", "customer_key"),
}


def _surrogate_key(id_column: str, key_column: str) -> Column:
    """Build a surrogate key. BI tools do not join on nulls, so a null id maps to a reserved key."""
    return F.coalesce(F.concat(F.lit("id:"), id_column), F.lit(UNKNOWN)).alias(
        key_column
    )


def build_sales_fact(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Join the order fact to its deduplicated line items and add the surrogate keys."""
    orders = fact.select(
        "order_id",
        "customer_unique_id",
        "order_status",
        purchase_date().alias("purchase_date"),
        *FACT_PARTITIONS,
    )
    line_items = items.select(
        "order_id", "order_item_id", "seller_id", "product_id", "price", "freight_value"
    )
    return orders.join(line_items, "order_id").select(
        "*", *[_surrogate_key(*keys) for keys in _DIMENSION_KEYS.values()]
    )


def build_dimension(
    name: str, source_df: DataFrame, attribute: str, sales: DataFrame
) -> DataFrame:
    """Return one row per id in `source_df` or `sales`, with its minimum `attribute` by code point, or `unknown`."""
    id_column, key_column = _DIMENSION_KEYS[name]
    grouped = union_all(
        [source_df.select(id_column, attribute), sales.select(id_column).distinct()]
    ).groupBy(id_column)
    members = grouped.agg(F.coalesce(F.min(attribute), F.lit(UNKNOWN)).alias(attribute))
    return members.select(_surrogate_key(id_column, key_column), id_column, attribute)


def build_date_dimension(fact: DataFrame) -> DataFrame:
    """Build a date dimension covering every day from the first purchase to the last."""
    date_range = fact.agg(
        F.sequence(F.min(purchase_date()), F.max(purchase_date())).alias("days")
    )
    day = F.col("purchase_date")
    return date_range.select(F.explode("days").alias("purchase_date")).withColumns(
        {
            "year": F.year(day),
            "quarter": F.quarter(day),
            "month_start": F.trunc(day, "month"),
            "week_start": F.trunc(day, "week"),
            "weekday": F.weekday(day) + 1,
        }
    )


def aggregate_sales_by_dimensions(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate line items, orders, customers and amounts by month, seller state, category and segment."""
    sales = star_tables[SALES].join(star_tables[DATES], "purchase_date", "left")
    for name, (id_column, key_column) in _DIMENSION_KEYS.items():
        sales = sales.join(star_tables[name].drop(id_column), key_column)
    return sales.groupBy("month_start", "seller_state", "category", "segment").agg(
        F.count("*").alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        or_zero(F.sum("price")).alias("item_revenue"),
        or_zero(F.sum("freight_value")).alias("freight_value"),
    )
