"""Business measures over the order fact table, at any grain. All order statuses are included."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import growth, or_zero, ratio
from tillhouse.functions.orders import positive_review_flag, purchase_month_start
from tillhouse.operators.calendar import fill_calendar


def fact_measures(count_unknown_customer: bool = False) -> dict[str, Column]:
    """Return each measure's aggregate expression. Distinct counts and means skip nulls; x/0 is null.

    `count_unknown_customer` counts null customer IDs as one extra customer, as some BI tools do.
    """
    revenue = F.sum("payment_value")
    freight = F.sum("freight_value")
    orders = F.count_distinct("order_id")
    customers = F.count_distinct("customer_unique_id")
    if count_unknown_customer:
        customers += or_zero(F.max(F.isnull("customer_unique_id").cast("int")))
    return {
        "revenue": revenue,
        "orders": orders,
        "customers": customers,
        "average_order_value": ratio(revenue, orders),
        "revenue_per_customer": ratio(revenue, customers),
        "freight_share": ratio(freight, F.sum("item_revenue") + freight),
        "on_time_delivery_rate": F.avg("delivered_on_time"),
        "average_review_score": F.avg("review_score"),
        "positive_review_rate": F.avg(positive_review_flag()),
    }


def _alias_measures(measures: Mapping[str, Column] | None) -> list[Column]:
    return [
        measure.alias(name) for name, measure in (measures or fact_measures()).items()
    ]


def evaluate_measures(
    fact: DataFrame,
    group_by: Sequence[Column | str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `measures` (default: all `fact_measures`) per group. Filter `fact` first to slice them."""
    return fact.groupBy(*group_by).agg(*_alias_measures(measures))


def aggregate_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate at several named grains in one pass using grouping sets.

    The `grain` column distinguishes a subtotal, where a dimension is rolled up, from a group whose
    dimension value is null. Empty input produces no rows, including totals.
    """
    dimensions = list(
        dict.fromkeys(name for grain in grains.values() for name in grain)
    )

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grain
        )

    grain_label = F.coalesce(
        *[
            F.when(F.grouping_id() == get_grouping_id(grain), name)
            for name, grain in grains.items()
        ]
    )
    grouped = df.groupingSets([list(grain) for grain in grains.values()], *dimensions)
    result = grouped.agg(grain_label.alias("grain"), *aggregates)
    return result.select("grain", *result.drop("grain").columns)


def measures_with_subtotals(
    fact: DataFrame,
    grains: Mapping[str, Sequence[str]],
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the measures at each named grain, aggregating subtotals directly from the fact rows."""
    return aggregate_grains(fact, grains, _alias_measures(measures))


def revenue_month_over_month(
    fact: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute month-over-month revenue growth for each series.

    All series share one continuous calendar, so missing months are filled with zero revenue.
    """
    monthly = aggregate_grains(
        fact.withColumn("month_start", purchase_month_start()),
        {name: [*grain, "month_start"] for name, grain in grains.items()},
        [F.sum("payment_value").alias("revenue")],
    )
    series_keys = monthly.drop("month_start", "revenue").columns
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy(*series_keys).orderBy("month_start")
    )
    return (
        fill_calendar(monthly, "month_start", series_keys, step="MONTH")
        .withColumn("revenue", or_zero("revenue"))
        .withColumn("previous_revenue", previous_revenue)
        .withColumn("growth", growth(F.col("revenue"), F.col("previous_revenue")))
    )


def customer_geography(fact: DataFrame) -> DataFrame:
    """Rank cities by revenue within each state, with customer counts and on-time delivery rates.

    Grouping by customer and by order in one pass yields both distinct counts and the repeat
    customer count. The ranking window then processes only one row per city.
    """
    city_keys = ["customer_state", "customer_city"]
    order_totals = fact.groupBy(*city_keys, "customer_unique_id", "order_id").agg(
        F.sum("payment_value").alias("revenue"),
        F.sum("delivered_on_time").alias("on_time"),
        F.count("delivered_on_time").alias("deliveries"),
    )
    grain_totals = aggregate_grains(
        order_totals,
        {
            "buyer": [*city_keys, "customer_unique_id"],
            "order": [*city_keys, "order_id"],
        },
        [
            F.count("order_id").alias("orders"),
            *[F.sum(name).alias(name) for name in ("revenue", "on_time", "deliveries")],
        ],
    )

    def sum_at_buyer_grain(name: str) -> Column:
        return F.sum(F.when(F.col("grain") == "buyer", F.col(name)))

    is_repeat_customer = F.col("customer_unique_id").isNotNull() & (F.col("orders") > 1)
    cities = grain_totals.groupBy(*city_keys).agg(
        F.count("order_id").alias("orders"),
        F.count("customer_unique_id").alias("customers"),
        F.count_if(is_repeat_customer).alias("repeat_customers"),
        sum_at_buyer_grain("revenue").alias("revenue"),
        ratio(sum_at_buyer_grain("on_time"), sum_at_buyer_grain("deliveries")).alias(
            "on_time_delivery_rate"
        ),
    )
    state_window = Window.partitionBy("customer_state")
    return cities.select(
        *city_keys,
        "orders",
        "customers",
        "repeat_customers",
        "revenue",
        ratio("revenue", F.sum("revenue").over(state_window)).alias("state_share"),
        F.rank().over(state_window.orderBy(F.desc("revenue"))).alias("state_rank"),
        "on_time_delivery_rate",
    )
