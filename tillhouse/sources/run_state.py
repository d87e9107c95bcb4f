"""Track the last successful publish: its completion time and the monthly partitions it processed."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.orders import (
    month_label,
    partition_month_start,
    purchase_month_start,
)
from tillhouse.sources import filesystem
from tillhouse.sources.documents import read_json_documents, write_json_document

STATE_SCHEMA = "last_successful_run timestamp, processed_partitions array<string>"


def record_success(orders_df: DataFrame, path: str) -> None:
    """Overwrite the run state with the months in an orders or fact table, ignoring rows without a date."""
    month_start = (
        partition_month_start()
        if "purchase_month" in orders_df.columns
        else purchase_month_start()
    )
    months_df = orders_df.select(month_start.alias("month")).distinct().dropna()
    partition_labels = months_df.agg(
        F.sort_array(F.collect_list(month_label("month")))
    ).first()[0]
    state = {
        "last_successful_run": datetime.now(UTC).isoformat(),
        "processed_partitions": partition_labels,
    }
    write_json_document(orders_df.sparkSession, path, state)


def read_processed_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Return one `partition_label` row per processed month, or no rows if there is no state file."""
    if not filesystem.exists(spark, path):
        return spark.createDataFrame([], "partition_label string")
    state_df = read_json_documents(spark, path, STATE_SCHEMA)
    return state_df.select(F.explode("processed_partitions").alias("partition_label"))
