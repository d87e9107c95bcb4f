"""Operators that depend on event ordering: status history and late arrival profiling.

A plain window would sort a whole feed, or all changes for a hot order id, in one task. Instead,
events are split into blocks that are sorted independently, and one summary row per block propagates
state to later blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero, ratio
from tillhouse.operators.changes import is_delete
from tillhouse.sources.workspace import materialize

# A minute, an hour, a day and a week.
WATERMARK_DELAYS_SECONDS = (60, 3_600, 86_400, 604_800)


def build_status_history(changes: DataFrame, block_rows: int = 2_000) -> DataFrame:
    """Build each order's status periods as a type 2 slowly changing dimension.

    Changes are applied in log order. A period ends at the next status change or at a delete.
    """
    feed = changes.select(
        "order_id",
        "change_id",
        "changed_at",
        # The struct is null for a delete, which distinguishes it from every status, including a null one.
        F.when(~is_delete(), F.struct("order_status")).alias("state"),
    )
    block_window = Window.partitionBy("order_id", "block").orderBy("change_id")
    state = F.col("state")
    is_period_start = state.isNotNull() & ~state.eqNullSafe(
        F.lag(state).over(block_window)
    )
    changes_with_periods = (
        _with_blocks(feed, block_rows)
        .distinct()
        .withColumns(
            {
                "period": F.sum(is_period_start.cast("int")).over(block_window),
                "next_at": F.lead("changed_at").over(block_window),
            }
        )
    )
    block_offsets = _compute_block_offsets(
        changes_with_periods.filter(F.col("block") >= 0)
    )
    period_number = (F.col("period") + or_zero("periods_before")).cast("int")
    valid_to = F.max_by(F.coalesce("next_at", "next_block_at"), "change_id")
    return (
        changes_with_periods.filter(state.isNotNull())
        .join(block_offsets, ["order_id", "block"], "left")
        .groupBy("order_id", period_number.alias("period_number"), "state.order_status")
        .agg(
            F.min_by("changed_at", "change_id").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            F.count("*").alias("changes"),
        )
    )


def _with_blocks(feed: DataFrame, block_rows: int) -> DataFrame:
    """Split the `change_id` range of orders with many changes into equal-width blocks. Others get block -1.

    Block size grows with the square root of an order's change count, and so does the number of blocks.
    """
    position = F.col("change_id").cast("double")
    change_count = F.count("*")
    num_blocks = change_count / F.greatest(F.sqrt(change_count), F.lit(block_rows))
    hot_orders = materialize(
        feed.groupBy("order_id")
        .agg(
            F.min(position).alias("origin"),
            ((F.max(position) - F.min(position) + 1) / num_blocks).alias("width"),
            change_count.alias("size"),
        )
        .filter(F.col("size") > block_rows),
        "long-histories",
    )
    if hot_orders.isEmpty():
        # No order exceeds `block_rows`, so all later steps can reuse a single shuffle.
        return feed.repartition("order_id").withColumn("block", F.lit(-1))
    block = F.coalesce(
        F.floor((position - F.col("origin")) / F.col("width")), F.lit(-1)
    )
    return feed.join(hot_orders, "order_id", "left").select(
        *feed.columns, block.alias("block")
    )


def _compute_block_offsets(changes_with_periods: DataFrame) -> DataFrame:
    """Compute each block's period number offset and the start time of the next block."""
    blocks = changes_with_periods.groupBy("order_id", "block").agg(
        F.min_by("state", "change_id").alias("first_state"),
        F.max_by("state", "change_id").alias("last_state"),
        F.min_by("changed_at", "change_id").alias("first_at"),
        F.max("period").alias("periods"),
    )
    order_window = Window.partitionBy("order_id").orderBy("block")
    continues_period = or_zero(
        (F.col("first_state") == F.lag("last_state").over(order_window)).cast("int")
    )
    cumulative_periods = F.sum(F.col("periods") - continues_period).over(order_window)
    return blocks.select(
        "order_id",
        "block",
        (cumulative_periods - F.col("periods")).alias("periods_before"),
        F.lead("first_at").over(order_window).alias("next_block_at"),
    )


def late_arrival_profile(
    events: DataFrame, delays_seconds: Sequence[int] = WATERMARK_DELAYS_SECONDS
) -> DataFrame:
    """Count the events that each watermark delay would drop, per `feed`.

    An event's lag is how far its `event_at` is behind the maximum `event_at` of all events with a
    strictly earlier `arrived_at`. Events are split into one block per arrival minute.
    """
    minute = F.date_trunc("minute", "arrived_at").alias("minute")
    max_event_time = F.max("event_at").alias("newest")
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_minutes_window = preceding_window.partitionBy("feed").orderBy("minute")
    prior_arrivals_window = preceding_window.partitionBy("feed", "minute").orderBy(
        "arrived_at"
    )
    max_by_minute = events.groupBy("feed", minute).agg(max_event_time)
    max_by_arrival = events.groupBy("feed", minute, "arrived_at").agg(max_event_time)
    prior_max = max_by_minute.select(
        "feed", "minute", F.max("newest").over(prior_minutes_window).alias("carried")
    )
    high_watermarks = max_by_arrival.join(prior_max, ["feed", "minute"]).select(
        "feed",
        "arrived_at",
        F.greatest("carried", F.max("newest").over(prior_arrivals_window)).alias(
            "clock"
        ),
    )
    lag_micros = F.unix_micros("clock") - F.unix_micros("event_at")
    late_counts = [
        F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            F.count("*").alias("events"),
            F.count_if(lag_micros > seconds * 1_000_000).alias("late_events"),
        )
        for seconds in delays_seconds
    ]
    return (
        events.join(high_watermarks, ["feed", "arrived_at"])
        .groupBy("feed")
        .agg(F.array(*late_counts).alias("losses"))
        .select("feed", F.inline("losses"))
        .withColumn("late_share", ratio("late_events", "events"))
    )
