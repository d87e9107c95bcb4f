"""What the time and status columns of an order mean. These apply to source and fact rows alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_POSITIVE_REVIEW_SCORE = 4
MAX_POOR_REVIEW_SCORE = 2


def is_delivered() -> Column:
    return F.col("order_status") == "delivered"


def purchase_date() -> Column:
    return F.to_date("order_purchase_timestamp")


def purchase_month_start() -> Column:
    return F.trunc(purchase_date(), "month")


def partition_month_start() -> Column:
    """The same month from a fact's partition columns, which a stored fact knows without a scan."""
    return F.make_date("purchase_year", "purchase_month", F.lit(1))


def month_label(month_start: Column | str) -> Column:
    """The `YYYY-MM` name of a monthly partition; null for the partition of undated orders."""
    return F.date_format(month_start, "yyyy-MM")


def on_time_flag() -> Column:
    """1 if delivered at or before the promised instant, else 0; null until delivered.

    An order that was delivered without a promise counts as late.
    """
    delivered_at = F.col("order_delivered_customer_date")
    kept_promise = delivered_at <= F.col("order_estimated_delivery_date")
    return F.when(kept_promise, 1).when(delivered_at.isNotNull(), 0)


def delivery_days() -> Column:
    """Calendar days from purchase to delivery. Negative if the source has them the wrong way."""
    return F.datediff("order_delivered_customer_date", "order_purchase_timestamp")


def days_late() -> Column:
    """Calendar days from the promised day to delivery; negative for early orders."""
    return F.datediff("order_delivered_customer_date", "order_estimated_delivery_date")


def positive_review_flag() -> Column:
    """1 or 0 from the order's mean review score; null without one."""
    return (F.col("review_score") >= MIN_POSITIVE_REVIEW_SCORE).cast("int")


def poor_review_flag() -> Column:
    """1 or 0 from the order's mean review score; null without one."""
    return (F.col("review_score") <= MAX_POOR_REVIEW_SCORE).cast("int")
