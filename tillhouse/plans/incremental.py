"""Incrementally update stored tables between full builds by recomputing only the affected data.

Only the fact rows of changed orders are rebuilt. The remaining rows in the affected month partitions
come from the stored fact table; only ids and dates are read from other partitions. The gold jobs expect
the full change feed since silver was loaded, and are safe to rerun with the same or an extended feed.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.orders import partition_month_start, purchase_date
from tillhouse.operators.changes import (
    is_delete,
    latest_changes,
    get_latest_reviews,
    merge_order_changes,
    get_affected_dates,
    with_changes_merged,
)
from tillhouse.operators.columns import TRANSFORMED_AT, add_audit_timestamp
from tillhouse.operators.facts import (
    FACT_PARTITIONS,
    FACT_SOURCES,
    ORDER_CHILD_TABLES,
    order_fact,
)
from tillhouse.operators.keys import with_membership_flag
from tillhouse.operators.sales import daily_sales_kpis
from tillhouse.operators.segments import customer_rfm
from tillhouse.operators.tables import ShopTables
from tillhouse.plans.lake import CUSTOMER_MART, DAILY_MART, FACT, GOLD, Lake
from tillhouse.plans.publish import enforce_gate
from tillhouse.plans.silver import read_silver
from tillhouse.sources.parquet import (
    truncate_partitions,
    rebalance_for_write,
    overwrite_partitions,
)
from tillhouse.sources.run_state import record_success
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.versions import VersionedTable
from tillhouse.sources.workspace import materialize


def merge_order_feed(orders: VersionedTable, changes: DataFrame) -> DataFrame:
    """Merge the change feed into the stored orders, then commit and return the new version."""
    return orders.write(
        merge_order_changes(ShopTables({"shop_orders": orders.read()}), changes)
    )


def upsert_reviews(reviews: VersionedTable, incoming_reviews: DataFrame) -> DataFrame:
    """Upsert incoming reviews as a new version, keeping the most recently answered record per review."""
    candidates = (
        reviews.read().unionByName(incoming_reviews)
        if reviews.versions()
        else incoming_reviews
    )
    return reviews.write(get_latest_reviews(candidates))


@dataclass(frozen=True)
class FactDelta:
    """The incremental update to a stored fact table that results from a change feed.

    `days` and `months` are the old and new purchase dates and months of the changed orders, including
    null. `rows` holds all fact rows in those months after the changes are applied.
    """

    days: DataFrame
    months: list[date | None]
    rows: DataFrame

    @classmethod
    def of(
        cls, published_fact: DataFrame, silver: ShopTables, changes: DataFrame
    ) -> FactDelta:
        deduped_changes = materialize(
            latest_changes(changes.select(*ORDERS.columns, "change_id", "change_type")),
            "changes",
        )
        days = materialize(
            get_affected_dates(published_fact, deduped_changes), "touched-days"
        )
        months = [row.month_start for row in _get_distinct_months(days).collect()]
        rebuilt_rows = materialize(
            _build_fact_for_orders(
                deduped_changes.filter(~is_delete()).select(*ORDERS.columns), silver
            ),
            "changed-fact",
        )
        unchanged_rows = published_fact.filter(_in_months(months)).join(
            deduped_changes.select("order_id"), "order_id", "left_anti"
        )
        return cls(days, months, rebuilt_rows.unionByName(unchanged_rows))


def restate_daily_kpis(lake: Lake, silver: ShopTables, changes: DataFrame) -> DataFrame:
    """Recompute the gold daily mart for the dates affected by the feed and return them as `order_date`.

    The mart must be in sync with the stored fact table, which supplies the previous dates of changed orders.
    """
    delta = FactDelta.of(lake.read_fact(), silver, changes)
    _replace_days(lake, delta)
    return delta.days


def refresh_fact_partitions(
    lake: Lake, silver: ShopTables, changes: DataFrame
) -> DataFrame:
    """Overwrite only the month partitions of the gold fact table that are affected by the feed.

    Return the `month_start` of each affected partition, null for the undated partition.
    """
    delta = FactDelta.of(lake.read_fact(), silver, changes)
    _replace_months(lake, delta)
    record_success(lake.read_fact(), lake.state_path)
    return _get_distinct_months(delta.days)


def apply_change_feed(lake: Lake, changes: DataFrame, gated: bool = True) -> None:
    """Apply the change feed to the gold tables.

    If `gated`, the updated fact table must pass the quality gate before anything is overwritten.
    The customer mart is fully rebuilt because its RFM quintiles depend on every customer. The seller
    mart is skipped because it does not depend on the orders.
    """
    silver = read_silver(lake, FACT_SOURCES)
    published_fact = lake.read_fact()
    delta = FactDelta.of(published_fact, silver, changes)
    if gated:
        merged_tables = with_changes_merged(silver.replacing(order_changes=changes))
        enforce_gate(
            merged_tables,
            published_fact.filter(~_in_months(delta.months)).unionByName(delta.rows),
            lake.report_path,
        )
    # Update the daily mart first: a rerun needs the old order dates in the stored fact to find the affected days.
    _replace_days(lake, delta)
    _replace_months(lake, delta)
    fact = lake.read_fact()
    lake.replace(GOLD, CUSTOMER_MART, customer_rfm(fact))
    record_success(fact, lake.state_path)


def _get_distinct_months(days: DataFrame) -> DataFrame:
    return days.select(F.trunc("order_date", "month").alias("month_start")).distinct()


def _in_months(months: Collection[date | None]) -> Column:
    """Return a month predicate that uses only the fact's partition columns, to allow partition pruning."""
    month = partition_month_start()
    return F.when(month.isNull(), None in months).otherwise(
        month.isin(list(filter(None, months)))
    )


def _build_fact_for_orders(orders: DataFrame, silver: ShopTables) -> DataFrame:
    """Build fact rows for the given orders, filtering child tables to those orders before aggregating."""

    def filter_to_orders(table: str, join_key: str) -> DataFrame:
        distinct_keys = orders.select(join_key).distinct()
        return silver.join(
            silver.frames[table],
            distinct_keys,
            join_key,
            "left_semi",
            rows_from=[table],
        )

    related_join_keys = silver.join_keys(("customers", *ORDER_CHILD_TABLES))
    frames = {
        "shop_orders": orders,
        **{
            table: filter_to_orders(table, join_key)
            for table, join_key in related_join_keys
        },
    }
    bucket_keys = silver.bucket_keys.intersection(related_join_keys)
    tables = ShopTables(
        frames, silver.with_repeats - {"shop_orders"}, silver.even_keys, bucket_keys
    )
    return order_fact(tables.measured(tables.join_keys(["shop_orders"])))


def _replace_days(lake: Lake, delta: FactDelta) -> None:
    def recompute_affected_days(mart: DataFrame) -> DataFrame:
        unaffected_rows = (
            with_membership_flag(mart, "touched", F.col("order_date"), delta.days)
            .filter("NOT touched")
            .drop("touched")
        )
        affected_orders = with_membership_flag(
            delta.rows, "touched", purchase_date(), delta.days
        ).filter("touched")
        return unaffected_rows.unionByName(daily_sales_kpis(affected_orders))

    lake.restate(GOLD, DAILY_MART, recompute_affected_days)


def _replace_months(lake: Lake, delta: FactDelta) -> None:
    path = lake.path(GOLD, FACT)
    non_empty_months = {
        month
        for (month,) in delta.rows.select(partition_month_start()).distinct().collect()
    }
    # Spark replaces the partitions only after all are written, so the same job can safely read from them.
    overwrite_partitions(
        add_audit_timestamp(
            rebalance_for_write(delta.rows, FACT_PARTITIONS), TRANSFORMED_AT
        ),
        path,
        FACT_PARTITIONS,
    )
    empty_partitions = [
        (month.year, month.month) if month else (None, None)
        for month in set(delta.months) - non_empty_months
    ]
    truncate_partitions(lake.spark, path, FACT_PARTITIONS, empty_partitions)
