"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero, ratio
from tillhouse.functions.orders import is_delivered, purchase_date, purchase_month_start
from tillhouse.operators.tiles import with_ntiles
from tillhouse.session import run_concurrently
from tillhouse.sources.workspace import materialize

TOP_SCORE = 5
SCORED_METRICS = {
    "r_score": "recency_days",
    "f_score": "frequency",
    "m_score": "monetary_value",
}


class SegmentRule(NamedTuple):
    """A segment name with its inclusive recency and frequency score ranges."""

    name: str
    recency: tuple[int, int]
    frequency: tuple[int, int]


# The first matching rule determines the segment.
SEGMENT_RULES = (
    SegmentRule("Champions", recency=(4, 5), frequency=(4, 5)),
    SegmentRule("Loyal", recency=(3, 5), frequency=(3, 5)),
    SegmentRule("Promising", recency=(4, 5), frequency=(1, 2)),
    SegmentRule("At Risk", recency=(1, 2), frequency=(3, 5)),
    SegmentRule("Needs Attention", recency=(1, 5), frequency=(1, 5)),
)


def customer_metrics(fact: DataFrame) -> DataFrame:
    """Compute recency in days, order count and spend per known customer with a delivered order.

    Recency is relative to the latest delivered purchase overall, including null customer ids. The
    aggregate is materialized because every scoring method reads it more than once.
    """
    customer_totals = materialize(
        fact.filter(is_delivered())
        .groupBy("customer_unique_id")
        .agg(
            F.max(purchase_date()).alias("last_purchase"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("payment_value").alias("monetary_value"),
        ),
        "buyers",
    )
    reference_date = customer_totals.agg(F.max("last_purchase")).first()[0]
    return customer_totals.filter(F.isnotnull("customer_unique_id")).select(
        "customer_unique_id",
        F.datediff(F.lit(reference_date), "last_purchase").alias("recency_days"),
        "frequency",
        "monetary_value",
    )


def segment_name(rules: Sequence[SegmentRule] = SEGMENT_RULES) -> Column:
    def matches(rule: SegmentRule) -> Column:
        return F.col("r_score").between(*rule.recency) & F.col("f_score").between(
            *rule.frequency
        )

    return F.coalesce(*[F.when(matches(rule), rule.name) for rule in rules])


def customer_rfm(
    fact: DataFrame,
    recent_scores_high: bool = False,
    rules: Sequence[SegmentRule] = SEGMENT_RULES,
) -> DataFrame:
    """Score customers by exact quintiles, breaking ties by id, and assign their segment.

    The published mart gives a recency score of 5 to the *least* recent customers, so its Champions
    are frequent but lapsed buyers. Set `recent_scores_high` for the conventional direction.
    In both cases, customers without a purchase timestamp rank lowest on recency.
    """
    customer_id = F.col("customer_unique_id")
    oldest_first = -F.col("recency_days")
    nulls_last = [] if recent_scores_high else [oldest_first.isNull()]
    orderings = {
        "r_score": [*nulls_last, oldest_first, customer_id],
        "f_score": [F.col("frequency"), customer_id],
        "m_score": [F.col("monetary_value"), customer_id],
    }
    scored_df = with_ntiles(customer_metrics(fact), orderings, TOP_SCORE)
    if not recent_scores_high:
        scored_df = scored_df.withColumn("r_score", TOP_SCORE + 1 - F.col("r_score"))
    rfm_code = F.concat(*[F.col(score).cast("string") for score in SCORED_METRICS])
    return scored_df.withColumns({"rfm_code": rfm_code, "segment": segment_name(rules)})


def approximate_rfm_scores(metrics: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Score `customer_metrics` output by approximate quintiles (rank error up to 1/accuracy).

    Unlike exact quintiles, this gives equal values equal scores, so some scores may go unused.
    """
    probabilities = [step / TOP_SCORE for step in range(1, TOP_SCORE)]
    columns = {
        score: F.col(metric).cast("double") for score, metric in SCORED_METRICS.items()
    }
    cut_points = metrics.agg(
        *[
            F.percentile_approx(columns[score], probabilities, accuracy).alias(score)
            for score in columns
        ]
    ).first()

    def assign_score(value: Column, thresholds: list[float]) -> Column:
        return sum(
            ((value > threshold).cast("int") for threshold in thresholds),
            F.when(value.isNotNull(), 1),
        )

    return metrics.withColumns(
        {
            score: assign_score(columns[score], cut_points[score] or [])
            for score in columns
        }
    )


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Compute the customer count, share and monetary value of each segment."""
    customer_count = F.count("*")
    return rfm.groupBy("segment").agg(
        customer_count.alias("customers"),
        ratio(customer_count, F.sum(customer_count).over(Window.partitionBy())).alias(
            "customer_share"
        ),
        F.sum("monetary_value").alias("monetary_value"),
        ratio(F.sum("monetary_value"), customer_count).alias("average_monetary_value"),
        F.avg("frequency").alias("average_frequency"),
        F.avg("recency_days").alias("average_recency_days"),
    )


def segment_migration(fact: DataFrame, cutoff: datetime) -> DataFrame:
    """Summarize customer transitions from their segment just before `cutoff` to their current one."""
    columns = [
        "customer_unique_id",
        "order_id",
        "order_status",
        "order_purchase_timestamp",
    ]
    purchases = materialize(
        fact.filter(is_delivered()).select(*columns, "payment_value"), "purchases"
    )
    prior_purchases = purchases.filter(F.col("order_purchase_timestamp") < cutoff)
    current_rfm, prior_rfm = run_concurrently(
        fact.sparkSession, customer_rfm, [purchases, prior_purchases]
    )
    prior_segments = prior_rfm.select(
        "customer_unique_id",
        F.col("segment").alias("from_segment"),
        F.col("monetary_value").alias("earlier_value"),
    )
    return (
        current_rfm.join(prior_segments, "customer_unique_id", "left")
        .fillna({"from_segment": "New"})
        .groupBy("from_segment", F.col("segment").alias("to_segment"))
        .agg(
            F.count("*").alias("customers"),
            F.sum(F.col("monetary_value") - or_zero("earlier_value")).alias(
                "added_value"
            ),
        )
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of the first delivered order.

    Orders are pre-aggregated per customer and month, so high-volume resellers do not cause skew.
    """
    monthly_activity = (
        fact.filter(is_delivered())
        .filter(
            F.isnotnull("customer_unique_id") & F.isnotnull("order_purchase_timestamp")
        )
        .groupBy("customer_unique_id", purchase_month_start().alias("month_start"))
        .agg(F.sum("payment_value").alias("revenue"))
        .withColumn(
            "cohort",
            F.min("month_start").over(Window.partitionBy("customer_unique_id")),
        )
    )
    cohort_age = F.months_between("month_start", "cohort").cast("int")
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        monthly_activity.groupBy("cohort", cohort_age.alias("months_later"))
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
        .withColumn("retention", ratio("customers", cohort_size))
    )
