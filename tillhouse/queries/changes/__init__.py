"""Apply the order change data capture (CDC) feed and report its effect on stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.orders import month_label
from tillhouse.operators import changes, history
from tillhouse.operators.columns import (
    deduplicate_rows,
    cast_money_to_double,
    union_all,
)
from tillhouse.operators.facts import order_fact
from tillhouse.operators.keys import with_membership_flag
from tillhouse.operators.quality.reconciliation import compute_partition_totals
from tillhouse.operators.sales import daily_sales_kpis
from tillhouse.plans import incremental
from tillhouse.plans.lake import DAILY_MART, GOLD
from tillhouse.queries import inputs
from tillhouse.sources.parquet import read_table
from tillhouse.sources.run_state import record_success, read_processed_partitions
from tillhouse.sources.schemas import EXPOSURES, ORDER_CHANGES, ORDERS, REVIEWS
from tillhouse.sources.versions import VersionedTable

SECOND_REVIEW_LOAD_TIME = datetime(2024, 7, 1, tzinfo=UTC)

# (table spec, event time column, arrival time column) for each feed.
_FEED_TIMESTAMP_COLUMNS = (
    (ORDER_CHANGES, "changed_at", "arrived_at"),
    (EXPOSURES, "exposed_at", "logged_at"),
)


def _get_versioned_table(
    spark: SparkSession, output_dir: str | None, table: str
) -> VersionedTable:
    return VersionedTable(
        spark, inputs.get_output_lake(spark, output_dir).path("current", table)
    )


def orders_change_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the orders snapshot if needed, then merge the change feed by order ID and commit a new version."""
    orders = _get_versioned_table(spark, output_dir, ORDERS.name)
    if not orders.versions():
        orders.write(deduplicate_rows(read_table(spark, data_dir, ORDERS)))
    return incremental.merge_order_feed(
        orders, inputs.read_change_feed(spark, data_dir)
    )


def reviews_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: datetime = SECOND_REVIEW_LOAD_TIME,
) -> DataFrame:
    """Upsert reviews in two chronological batches, keeping the latest answer for each review."""
    table = _get_versioned_table(spark, output_dir, REVIEWS.name)
    reviews = read_table(spark, data_dir, REVIEWS)
    is_first_batch = (F.col("review_creation_date") < second_load_from).eqNullSafe(True)
    incremental.upsert_reviews(table, reviews.filter(is_first_batch))
    return incremental.upsert_reviews(table, reviews.filter(~is_first_batch))


def fact_partition_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, overwrite only the months affected by the feed, and return all partition totals."""
    lake = inputs.get_output_lake(spark, output_dir)
    silver = inputs.load_fact_sources(spark, data_dir)
    lake.replace_fact(order_fact(silver))
    refreshed_months = incremental.refresh_fact_partitions(
        lake, silver, inputs.read_change_feed(spark, data_dir)
    )
    totals = compute_partition_totals(lake.read_fact())
    flagged_totals = with_membership_flag(
        totals,
        "rewritten",
        F.col("partition_label"),
        refreshed_months.select(month_label("month_start")),
    )
    return cast_money_to_double(
        flagged_totals.select("partition_label", "rewritten", *totals.columns[1:])
    )


def daily_kpis_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table and daily mart, recompute only the days affected by the feed, and return all days."""
    lake = inputs.get_output_lake(spark, output_dir)
    silver = inputs.load_fact_sources(spark, data_dir)
    lake.replace(
        GOLD, DAILY_MART, daily_sales_kpis(lake.replace_fact(order_fact(silver)))
    )
    restated_days = incremental.restate_daily_kpis(
        lake, silver, inputs.read_change_feed(spark, data_dir)
    )
    mart = lake.read(GOLD, DAILY_MART)
    return cast_money_to_double(
        with_membership_flag(mart, "restated", F.col("order_date"), restated_days)
    )


def pending_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark the snapshot's monthly partitions as processed and compare that state with the current orders."""
    state_path = inputs.get_output_lake(spark, output_dir).state_path
    record_success(read_table(spark, data_dir, ORDERS), state_path)
    snapshot = inputs.load_silver_tables(spark, data_dir, [ORDERS.name])
    current_orders = changes.merge_order_changes(
        snapshot, inputs.read_change_feed(spark, data_dir)
    )
    return changes.get_partition_progress(
        current_orders, read_processed_partitions(spark, state_path)
    )


def stale_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly partitions where the orders snapshot no longer matches the source."""
    snapshot = inputs.load_silver_tables(spark, data_dir, [ORDERS.name])
    return changes.stale_partitions(snapshot, inputs.read_change_feed(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history with validity intervals (SCD Type 2)."""
    return history.build_status_history(inputs.read_change_feed(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events per feed that a watermark of one minute, hour, day or week would drop."""
    events = union_all(
        read_table(spark, data_dir, spec).select(
            F.lit(spec.name).alias("feed"),
            F.col(spec.key[0]).alias("position"),
            F.col(event_time_col).alias("event_at"),
            F.col(arrival_time_col).alias("arrived_at"),
        )
        for spec, event_time_col, arrival_time_col in _FEED_TIMESTAMP_COLUMNS
    )
    return history.late_arrival_profile(events.distinct())
