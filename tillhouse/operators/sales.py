"""The daily sales mart, and the dashboard KPIs and time series derived from it."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero, ratio, rounded_mean, rounded_ratio
from tillhouse.functions.orders import (
    days_late,
    is_delivered,
    positive_review_flag,
    purchase_date,
)
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.facts import FACT_AMOUNTS

# Inclusive start and end dates. None leaves that end unbounded.
DateRange = tuple[date | None, date | None]


def _daily_aggregates() -> dict[str, Column]:
    """Return the daily mart's aggregate expressions, which include only delivered orders."""

    def when_delivered(name: str) -> Column:
        return F.when(is_delivered(), F.col(name))

    def mean_of_integers(name: str, scale: int) -> Column:
        return rounded_ratio(
            F.sum(when_delivered(name)), F.count(when_delivered(name)), scale
        )

    order_count = F.count_if(is_delivered())
    item_revenue, freight, revenue = (
        F.sum(when_delivered(amount)) for amount in FACT_AMOUNTS
    )
    aggregates = {
        "orders": order_count,
        "customers": F.count_distinct(when_delivered("customer_unique_id")),
        "revenue": revenue,
        "average_order_value": rounded_ratio(revenue, order_count, 2),
        "freight_revenue": freight,
        "freight_share": rounded_ratio(freight, item_revenue + freight, 4),
        "on_time_delivery_rate": mean_of_integers("delivered_on_time", 4),
        "average_delivery_days": mean_of_integers("delivery_days", 2),
        "average_review_score": rounded_mean(when_delivered("review_score"), 2),
    }
    return {name: agg.alias(name) for name, agg in aggregates.items()}


def daily_sales_kpis(fact: DataFrame) -> DataFrame:
    """Aggregate delivered orders by purchase date, including null. Days without any are omitted."""
    grouped = fact.filter(is_delivered()).groupBy(purchase_date().alias("order_date"))
    return grouped.agg(*_daily_aggregates().values())


def build_compact_daily_kpis(fact: DataFrame) -> DataFrame:
    """Build the daily mart for the compact build, which omits the freight metrics."""
    return daily_sales_kpis(fact).drop("freight_revenue", "freight_share")


def build_kpi_extract(daily_kpis: DataFrame) -> DataFrame:
    """Format the daily mart for the portable BI extract, sorted by date with nulls first."""
    return daily_kpis.drop("freight_revenue").orderBy("order_date")


def _in_date_range(period: DateRange) -> Column:
    order_date, (start, end) = F.col("order_date"), period
    return order_date.between(start or order_date, end or order_date)


def daily_trend(daily_kpis: DataFrame, period: DateRange = (None, None)) -> DataFrame:
    """Return the time series for the revenue and customer experience charts, sorted by date."""
    columns = ["order_date", "revenue", "average_review_score", "average_delivery_days"]
    return (
        daily_kpis.filter(_in_date_range(period)).select(*columns).orderBy("order_date")
    )


def period_kpis(daily_kpis: DataFrame, periods: Mapping[str, DateRange]) -> DataFrame:
    """Compute the headline KPIs for each named date range in one pass over the daily mart.

    The on-time rate weights each day's published rate by its order count. Days with a null rate
    still count in the denominator; use the `on_time_delivery_rate` measure for the exact value.
    """
    order_date = F.col("order_date")
    on_time_orders = F.col("on_time_delivery_rate").cast("decimal(5,4)") * F.col(
        "orders"
    )

    def build_kpi_struct(name: str, start: date | None, end: date | None) -> Column:
        in_period = _in_date_range((start, end))
        order_count = or_zero(F.sum(F.when(in_period, F.col("orders"))))
        revenue = or_zero(F.sum(F.when(in_period, F.col("revenue"))))
        return F.struct(
            F.lit(name).alias("period"),
            (F.lit(start) if start else F.min(order_date)).alias("start_date"),
            (F.lit(end) if end else F.max(order_date)).alias("end_date"),
            order_count.alias("orders"),
            revenue.alias("revenue"),
            or_zero(ratio(revenue, order_count)).alias("average_order_value"),
            ratio(or_zero(F.sum(F.when(in_period, on_time_orders))), order_count).alias(
                "on_time_rate"
            ),
        )

    period_kpis = F.array(
        *[build_kpi_struct(name, *bounds) for name, bounds in periods.items()]
    )
    return daily_kpis.agg(period_kpis.alias("cards")).select(F.inline("cards"))


def calendar_daily_trend(fact: DataFrame) -> DataFrame:
    """Build a gap-filled daily series of all-order totals and daily mart metrics for trend charts."""
    aggregates = _daily_aggregates()
    daily_df = fact.groupBy(purchase_date().alias("calendar_date")).agg(
        F.count_distinct("order_id").alias("all_orders"),
        F.sum("payment_value").alias("all_revenue"),
        aggregates["orders"].alias("delivered_orders"),
        aggregates["revenue"].alias("delivered_revenue"),
        aggregates["average_review_score"],
        aggregates["average_delivery_days"],
    )
    zero_fill_columns = (
        "all_orders",
        "all_revenue",
        "delivered_orders",
        "delivered_revenue",
    )
    return fill_calendar(daily_df, "calendar_date").withColumns(
        {name: or_zero(name) for name in zero_fill_columns}
    )


def lateness_review_impact(fact: DataFrame) -> DataFrame:
    """Summarize review scores of delivered orders by days past the estimated delivery date."""
    return (
        fact.filter(is_delivered())
        .groupBy(days_late().alias("days_late"))
        .agg(
            F.count("*").alias("orders"),
            F.count("review_score").alias("reviewed_orders"),
            F.avg("review_score").alias("average_review_score"),
            F.avg(positive_review_flag()).alias("positive_review_rate"),
        )
    )
