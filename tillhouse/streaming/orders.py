"""Streaming jobs that consume the order database's change data capture (CDC) feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero, ratio
from tillhouse.functions.orders import (
    delivery_days,
    is_delivered,
    on_time_flag,
    purchase_date,
)
from tillhouse.operators.changes import is_delete, latest_changes
from tillhouse.operators.columns import deduplicate_rows
from tillhouse.operators.facts import aggregate_payments
from tillhouse.operators.keys import sum_per_key
from tillhouse.session import cached
from tillhouse.sources.schemas import ORDERS
from tillhouse.sources.versions import MicroBatchTable, VersionedTable
from tillhouse.sources.workspace import materialize
from tillhouse.streaming.job import StreamJob, is_late_arrival, current_batch_time

# Statuses of orders that are still awaiting delivery.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")


class OrderUpsert(StreamJob):
    """Upsert changes to maintain the current state of each order.

    Deleted orders are kept as tombstones so that an older, out-of-order change cannot restore them.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.orders = MicroBatchTable(spark, self.path("orders"), merge=latest_changes)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.select(*ORDERS.columns, "change_id", "change_type")
        self.orders.write(latest_changes(changes), batch_id)

    def result(self) -> DataFrame:
        return self.orders.read().select(
            *ORDERS.columns,
            F.col("change_id").alias("last_change_id"),
            is_delete().alias("deleted"),
        )


class DailyKpis(StreamJob):
    """Aggregate delivered orders by purchase date, applying corrections, cancellations and deletes.

    When an order changes, its previous state is retracted from the daily totals and its new state
    is added, so no day is ever recomputed. The state store tracks each order's latest change and
    the batches it appeared in, so previous states are read from those batches only, regardless of
    history size. Late-arriving changes are written to `late_changes` instead of being applied.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str, payments: DataFrame):
        super().__init__(spark, base_dir)
        self.payments = payments
        self.late_changes = MicroBatchTable(spark, self.path("late_changes"))
        self.states = VersionedTable(spark, self.path("order_states"))
        self.days = MicroBatchTable(
            spark, self.path("days"), merge=lambda df: sum_per_key(df, ["order_date"])
        )

    @cached_property
    def _paid(self) -> DataFrame:
        """Total payment value per order, materialized once by the first batch."""
        return materialize(
            aggregate_payments(deduplicate_rows(self.payments)).select(
                "order_id", "payment_value"
            ),
            "paid",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delivery_metrics = F.struct(
            purchase_date().alias("order_date"),
            on_time_flag().alias("on_time"),
            delivery_days().alias("days"),
        )
        changes = stream_df.select(
            "order_id",
            F.when(
                is_late_arrival("changed_at", "arrived_at"),
                F.struct(*stream_df.columns),
            ).alias("late_change"),
            F.struct(
                "change_id",
                F.when(~is_delete() & is_delivered(), delivery_metrics).alias(
                    "counted"
                ),
            ).alias("state"),
            current_batch_time().alias("batch"),
        )
        grouped_changes = changes.groupBy("order_id", "late_change")
        updates = grouped_changes.agg(
            F.max("state").alias("state"), F.collect_set("batch").alias("batches")
        )
        return updates.withColumn("batch", current_batch_time())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_late_changes = batch_df.filter(
                F.isnotnull("late_change") & (F.size("batches") == 1)
            )
            self.late_changes.write(new_late_changes.select("late_change.*"), batch_id)
            self.days.write(
                self._day_deltas(batch_df.filter(F.isnull("late_change"))), batch_id
            )

    def _states(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write the batch's order states and return the current and previous states of those orders."""
        batch_refs = (
            updates.select("batch", F.explode("batches").alias("seen"))
            .distinct()
            .collect()
        )
        current = self.states.write(
            updates.select("order_id", "state.*"),
            batch_refs[0].batch if batch_refs else 0,
        )
        history_paths = [
            self.states.folder(row.seen) for row in batch_refs if row.seen != row.batch
        ]
        history = (
            updates.sparkSession.read.schema(current.schema).parquet(*history_paths)
            if history_paths
            else current.limit(0)
        )
        return current, latest_changes(
            history.join(current.select("order_id"), "order_id", "left_semi")
        )

    def _day_deltas(self, updates: DataFrame) -> DataFrame:
        current, previous = self._states(updates)
        signed_states = current.withColumn("sign", F.lit(1)).unionByName(
            previous.withColumn("sign", F.lit(-1))
        )
        order_payments = self._paid.join(
            current.select("order_id"), "order_id", "left_semi"
        )
        measures = {
            "orders": F.lit(1),
            "revenue": F.col("payment_value"),
            "on_time": F.col("on_time"),
            "deliveries": F.col("on_time").isNotNull().cast("int"),
            "days": F.col("days"),
            "durations": F.col("days").isNotNull().cast("int"),
        }
        return (
            signed_states.filter(F.isnotnull("counted"))
            .select("order_id", "sign", "counted.*")
            .join(order_payments, "order_id", "left")
            .groupBy("order_date")
            .agg(
                *[
                    or_zero(F.sum(F.col("sign") * measures[name])).alias(name)
                    for name in measures
                ]
            )
        )

    def result(self) -> DataFrame:
        return (
            self.days.read()
            .filter(F.col("orders") > 0)
            .select(
                "order_date",
                "orders",
                "revenue",
                ratio("on_time", "deliveries").alias("on_time_delivery_rate"),
                ratio("days", "durations").alias("average_delivery_days"),
            )
        )


class OverdueOrders(StreamJob):
    """Track open orders past their estimated delivery date as of the feed's latest commit time.

    The state store tracks each order's latest change. Each snapshot holds only the open orders,
    since any of them can become overdue without receiving a change. The work per batch does not
    grow with history.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.updates = VersionedTable(spark, self.path("updates"))
        self.clock = VersionedTable(spark, self.path("clock"))
        self.open_orders = VersionedTable(spark, self.path("open_orders"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_open = F.isnull("order_delivered_customer_date") & F.col(
            "order_status"
        ).isin(*OPEN_STATUSES)
        order_details = F.struct(
            "order_status",
            "order_estimated_delivery_date",
            F.col("changed_at").alias("last_changed_at"),
        )
        return stream_df.groupBy("order_id").agg(
            F.max_by(F.when(~is_delete() & is_open, order_details), "change_id").alias(
                "open"
            ),
            F.max("changed_at").alias("clock"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self.updates.write(batch_df, batch_id)
        commit_times = updates.select("clock")
        open_orders = updates.filter(F.isnotnull("open")).select("order_id", "open.*")
        if batch_id:
            commit_times = commit_times.union(self.clock.read(before=batch_id))
            previous_snapshot = self.open_orders.read(before=batch_id).drop(
                "days_overdue"
            )
            open_orders = open_orders.unionByName(
                previous_snapshot.join(updates, "order_id", "left_anti")
            )
        latest_commit_time = self.clock.write(
            commit_times.agg(F.max("clock").alias("clock")), batch_id
        ).scalar()
        due_date = F.col("order_estimated_delivery_date")
        days_overdue = F.when(
            due_date < latest_commit_time, F.datediff(latest_commit_time, due_date)
        )
        self.open_orders.write(
            open_orders.withColumn("days_overdue", days_overdue), batch_id
        )

    def result(self) -> DataFrame:
        return self.open_orders.read().filter(F.isnotnull("days_overdue"))
