"""Model training and scoring queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import cast_money_to_double
from tillhouse.operators.models import clusters, conversion, delays, order_risk
from tillhouse.operators.segments import customer_metrics
from tillhouse.queries import inputs

TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)
_ITEM_TABLES = ("order_items", "products", "sellers")


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller and destination effects on delivery time, each controlling for the other."""
    items = inputs.read_raw_tables(spark, data_dir, ["order_items"])["order_items"]
    return delays.delay_attribution(inputs.fact(spark, data_dir, using=[]), items)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and monetary value."""
    metrics = customer_metrics(inputs.fact(spark, data_dir, using=["payments"]))
    return cast_money_to_double(clusters.customer_clusters(metrics))


def conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's conversion rates, adjusted for basket value, freight and promised delivery days."""
    return conversion.conversion_model(inputs.load_clean_exposures(spark, data_dir))


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery, as of purchase time, for orders on or after `cutoff`."""
    tables = inputs.read_raw_tables(spark, data_dir, _ITEM_TABLES)
    fact = inputs.fact(spark, data_dir, using=["order_items", "payments"])
    return order_risk.predict_late_delivery_risk(fact, tables, cutoff)


def poor_review_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a poor review, as of delivery time, for orders on or after `cutoff`."""
    tables = inputs.read_raw_tables(spark, data_dir, _ITEM_TABLES)
    return order_risk.predict_poor_review_risk(
        inputs.fact(spark, data_dir), tables, cutoff
    )
