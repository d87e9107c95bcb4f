"""The chance that an order arrives late, or gets a poor review.

Both are logistic models, trained on orders bought before a cutoff and applied to the later ones.
Sellers, categories and states are too many for a coefficient each. They enter through their track
record in the training orders instead, which is an aggregation and a join at any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import clamp, logistic, or_zero
from tillhouse.functions.orders import days_late, is_delivered, poor_review_flag
from tillhouse.operators.keys import join_aggregate
from tillhouse.session import run_concurrently
from tillhouse.sources.workspace import materialize

_FACTORS = ("customer_state", "seller_id", "seller_state", "category")
_FOLDS = 5

# A track record is pulled toward the average as if it had this many average order lines as well.
_PRIOR_LINES = 10


def _log1p_nonnegative(value: Column | str) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))


def _basket_features() -> list[Column]:
    return [
        *map(
            _log1p_nonnegative,
            ("payment_value", "freight_value", "item_count", "seller_count"),
        )
    ]


def predict_late_delivery_risk(
    fact: DataFrame, tables: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """`late` and `late_probability` of later deliveries, from what was known at their purchase."""
    promised = F.datediff("order_estimated_delivery_date", "order_purchase_timestamp")
    duration = _log1p_nonnegative("delivery_days")
    orders = _build_examples(
        fact,
        cutoff,
        label=1 - F.col("delivered_on_time"),
        inputs=[_log1p_nonnegative(promised), promised.isNull(), *_basket_features()],
        signals=[
            duration,
            F.when(promised.isNotNull(), duration - _log1p_nonnegative(promised)),
        ],
    )
    scored = _predict(orders, tables).filter(F.isnotnull("label"))
    return scored.toDF("order_id", "late", "late_probability")


def predict_poor_review_risk(
    fact: DataFrame, tables: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """`poor` and `poor_probability` of later orders, from what was known at their delivery."""
    lateness = [
        F.col("delivered_on_time") == 0,
        _log1p_nonnegative(days_late()),
        days_late().isNull(),
    ]
    orders = _build_examples(
        fact,
        cutoff,
        label=poor_review_flag(),
        inputs=[*lateness, _log1p_nonnegative("delivery_days"), *_basket_features()],
        signals=[clamp(F.col("review_score"), 1, 5), poor_review_flag()],
    )
    return _predict(orders, tables).toDF("order_id", "poor", "poor_probability")


def _build_examples(
    fact: DataFrame,
    cutoff: datetime,
    label: Column,
    inputs: Sequence[Column],
    signals: Sequence[Column],
) -> DataFrame:
    """The dated, delivered orders with a single fact row; before the cutoff, only labelled ones.

    `signals` are the outcomes that track records are made of. They are kept for training orders
    only, so that nothing about a later order's outcome can reach a prediction.
    """
    training = F.col("order_purchase_timestamp") < cutoff
    columns = {
        "eligible": is_delivered()
        & F.when(training, label.isNotNull()).otherwise(~training),
        "customer_state": F.col("customer_state"),
        "training": training,
        "label": label,
        "inputs": F.array(*[or_zero(value.cast("double")) for value in inputs]),
        **{
            f"signal_{n}": F.when(training, value.cast("double"))
            for n, value in enumerate(signals)
        },
    }
    orders = fact.groupBy("order_id").agg(
        F.count("*").alias("fact_rows"),
        *[F.first(columns[name]).alias(name) for name in columns],
    )
    return materialize(
        orders.filter((F.col("fact_rows") == 1) & F.col("eligible")), "examples"
    )


def _get_order_factors(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct sellers and categories of each order, with the seller's state."""
    products = tables["products"].groupBy("product_id")
    sellers = tables["sellers"].groupBy("seller_id")
    categories = products.agg(F.min("product_category_name").alias("category"))
    origins = sellers.agg(F.min("seller_state").alias("seller_state"))
    items = join_aggregate(tables["order_items"], categories, ["product_id"])
    lines = items.select("order_id", "seller_id", "category").distinct()
    return join_aggregate(lines, origins, ["seller_id"])


def _compute_target_encodings(
    orders: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Per order, factor and signal: how far training orders of the same kind were from the average.

    A training order sees only the other folds. It would otherwise find its own outcome in the
    record, and the model would trust small sellers' records far too much.
    """
    signals = [name for name in orders.columns if name.startswith("signal_")]
    means = orders.agg(*map(F.avg, signals)).first()
    fold = F.when(
        F.col("training"), F.pmod(F.hash("order_id"), F.lit(_FOLDS))
    ).otherwise(_FOLDS)
    centred = [
        (F.col(name) - F.lit(mean)).alias(name) for name, mean in zip(signals, means)
    ]
    outcomes = orders.select(
        "order_id", "customer_state", "training", fold.alias("fold"), *centred
    )
    lines = materialize(
        outcomes.join(_get_order_factors(tables), "order_id"), "order-lines"
    )

    def record_of(factor: str) -> DataFrame:
        other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(_FOLDS)), F.col("fold"))
        weight = F.sum("lines") + _PRIOR_LINES
        return materialize(
            lines.filter("training")
            .groupBy(factor, "fold")
            .agg(
                F.count("*").alias("lines"),
                *[F.sum(name).alias(name) for name in signals],
            )
            .withColumn("fold", F.explode(other_folds))
            .groupBy(factor, "fold")
            .agg(
                *[(F.sum(name) / weight).alias(f"{factor}_{name}") for name in signals]
            ),
            "track-record",
        )

    known = lines
    for factor, record in zip(
        _FACTORS, run_concurrently(orders.sparkSession, record_of, _FACTORS)
    ):
        known = known.join(record, [factor, "fold"], "left")
    added = known.drop(*lines.columns).columns
    return known.groupBy("order_id").agg(
        *[F.avg(or_zero(name)).alias(name) for name in added]
    )


def _predict(orders: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """`order_id`, `label` and `probability` of the orders after the cutoff; 0.5 without training."""
    later = ~F.col("training")
    labels = orders.filter("training").agg(F.avg("label").alias("share")).first()
    if labels.share in (None, 0, 1):
        constant = F.lit(0.5 if labels.share is None else labels.share)
        return orders.filter(later).select(
            "order_id", "label", constant.alias("probability")
        )

    records = _compute_target_encodings(orders, tables)
    inputs = F.concat(
        "inputs", F.array(*map(or_zero, records.drop("order_id").columns))
    )
    rows = orders.join(records, "order_id", "left").select(
        "order_id", "training", "label", inputs.alias("inputs")
    )
    examples = materialize(rows, "features")
    training = examples.filter("training").withColumn(
        "features", array_to_vector("inputs")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training)
    # Sums depend on task order in their last bits. Rounding keeps that noise out of the scores.
    intercept, *weights = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        F.col("inputs")[n] * weight for n, weight in enumerate(weights)
    )
    probability = F.round(logistic(log_odds), 8)
    return examples.filter(later).select(
        "order_id", "label", probability.alias("probability")
    )
