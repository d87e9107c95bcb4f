"""Gold tables and their underlying aggregates, each built independently from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import facts, sales, segments, sellers
from tillhouse.operators.columns import TRANSFORMED_AT, cast_money_to_double
from tillhouse.operators.tables import ShopTables
from tillhouse.plans.lake import CUSTOMER_MART, DAILY_MART, GOLD, SELLER_MART
from tillhouse.queries import inputs


def _build_compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ShopTables(inputs.read_raw_tables(spark, data_dir, facts.FACT_SOURCES))
    return facts.build_compact_order_fact(tables.measured())


def _load_by_order_id(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return inputs.load_silver_tables(spark, data_dir, [table]).by(table, "order_id")


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order fact table partitioned by purchase month, totaling each order without double counting."""
    fact = inputs.get_output_lake(spark, output_dir).replace_fact(
        inputs.fact(spark, data_dir)
    )
    return cast_money_to_double(fact.drop(TRANSFORMED_AT))


def fact_orders_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the compact fact table, which has fewer columns and does not deduplicate source rows."""
    fact = inputs.get_output_lake(spark, output_dir).replace_fact(
        _build_compact_fact(spark, data_dir)
    )
    return cast_money_to_double(fact.drop(TRANSFORMED_AT))


def daily_sales_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily mart: revenue, freight, delivery and review metrics for delivered orders."""
    mart = sales.daily_sales_kpis(inputs.fact(spark, data_dir))
    return cast_money_to_double(
        inputs.get_output_lake(spark, output_dir).replace(GOLD, DAILY_MART, mart)
    )


def seller_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seller mart: orders, item revenue, freight and review score per seller."""
    mart = inputs.seller_mart(spark, data_dir)
    return cast_money_to_double(
        inputs.get_output_lake(spark, output_dir).replace(GOLD, SELLER_MART, mart)
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer mart: recency, frequency and monetary (RFM) quintiles and a segment per customer."""
    mart = segments.customer_rfm(inputs.fact(spark, data_dir, using=["payments"]))
    return cast_money_to_double(
        inputs.get_output_lake(spark, output_dir).replace(GOLD, CUSTOMER_MART, mart)
    )


def customer_rfm_recent_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart with conventional recency scoring, where the most recent buyers score 5."""
    fact = inputs.fact(spark, data_dir, using=["payments"])
    return cast_money_to_double(segments.customer_rfm(fact, recent_scores_high=True))


def daily_kpis_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs from the compact fact table, without deduplicating source rows."""
    return cast_money_to_double(
        sales.build_compact_daily_kpis(_build_compact_fact(spark, data_dir))
    )


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items by order ID, including orphan IDs missing from the orders table."""
    return cast_money_to_double(
        facts.aggregate_items(_load_by_order_id(spark, data_dir, "order_items"))
    )


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment amounts and methods by order ID."""
    return cast_money_to_double(
        facts.aggregate_payments(_load_by_order_id(spark, data_dir, "payments"))
    )


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score per order ID."""
    return facts.aggregate_reviews(_load_by_order_id(spark, data_dir, "reviews"))


def seller_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items by seller and order to link the seller mart to the fact table."""
    return cast_money_to_double(
        sellers.aggregate_seller_orders(
            _load_by_order_id(spark, data_dir, "order_items")
        )
    )


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value before scoring."""
    fact = inputs.fact(spark, data_dir, using=["payments"])
    return cast_money_to_double(segments.customer_metrics(fact))
