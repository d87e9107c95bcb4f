"""Analytical queries for customers, sellers and product categories."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import (
    fulfillment,
    measures,
    performance,
    sales,
    segments,
    sellers,
    sketches,
)
from tillhouse.operators.columns import cast_money_to_double
from tillhouse.plans.lake import GOLD
from tillhouse.queries import inputs

EARLIER_SCORING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)

_SALES_SOURCES = ("order_items", "shop_orders")
_CATEGORY_TABLES = ("products", "category_translation")


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue growth, late delivery and poor review metrics per product category."""
    tables = inputs.load_silver_tables(
        spark, data_dir, (*_SALES_SOURCES, *_CATEGORY_TABLES, "reviews")
    )
    categorized = performance.with_categories(tables)
    return cast_money_to_double(
        performance.compute_monthly_performance(categorized, "category")
    )


def seller_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue growth, late delivery and poor review metrics per seller."""
    tables = inputs.load_silver_tables(spark, data_dir, (*_SALES_SOURCES, "reviews"))
    return cast_money_to_double(
        performance.compute_monthly_performance(tables, "seller_id")
    )


def top_growing_sellers(
    spark: SparkSession, data_dir: str, base_year: int = 2023, current_year: int = 2024
) -> DataFrame:
    """Return each category's top five sellers by contribution to growth from `base_year` to `current_year`."""
    tables = inputs.load_silver_tables(
        spark, data_dir, (*_SALES_SOURCES, *_CATEGORY_TABLES)
    )
    return cast_money_to_double(
        performance.top_growing_sellers(tables, base_year, current_year)
    )


def seller_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute carrier handoff reliability and delivery time per seller."""
    return fulfillment.seller_fulfillment(
        inputs.load_silver_tables(spark, data_dir, _SALES_SOURCES)
    )


def seller_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the seller mart by state, including the relationship between seller size and review score."""
    return cast_money_to_double(
        sellers.seller_state_summary(inputs.seller_mart(spark, data_dir))
    )


def lateness_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by number of days past the promised delivery date."""
    return sales.lateness_review_impact(inputs.fact(spark, data_dir, using=["reviews"]))


def customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue within each state, with customer counts and delivery metrics."""
    fact = inputs.fact(spark, data_dir, using=["payments"])
    return cast_money_to_double(measures.customer_geography(fact))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and monetary value of each RFM segment."""
    rfm = segments.customer_rfm(inputs.fact(spark, data_dir, using=["payments"]))
    return cast_money_to_double(segments.segment_distribution(rfm))


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    earlier_cutoff: datetime = EARLIER_SCORING_CUTOFF,
) -> DataFrame:
    """Summarize customer transitions between RFM segments since `earlier_cutoff`."""
    fact = inputs.fact(spark, data_dir, using=["payments"])
    return cast_money_to_double(segments.segment_migration(fact, earlier_cutoff))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    fact = inputs.fact(spark, data_dir, using=["payments"])
    return cast_money_to_double(segments.cohort_retention(fact))


def approx_customer_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer sketches per month and state, then merge them to estimate distinct counts at every grain."""
    customer_sketches = sketches.build_customer_sketches(
        inputs.fact(spark, data_dir, using=[])
    )
    stored_sketches = inputs.get_output_lake(spark, output_dir).replace(
        GOLD, "customer_sketches", customer_sketches
    )
    return sketches.estimate_customers(stored_sketches)


def approx_order_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of order value, freight and delivery time per customer state."""
    fact = inputs.fact(spark, data_dir, using=["order_items", "payments"])
    return sketches.estimate_order_percentiles(fact)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quantile boundaries, so tied values get the same score."""
    metrics = segments.customer_metrics(
        inputs.fact(spark, data_dir, using=["payments"])
    )
    return cast_money_to_double(segments.approximate_rfm_scores(metrics))
