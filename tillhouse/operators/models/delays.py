"""Decompose delivery time into seller and destination-state effects (two-way ridge regression).

Given the state effects, each seller's optimal effect is a shrunken mean. Substituting it leaves one
equation per state, solved by conjugate gradient in a few passes over the seller-by-state counts.
The solver is matrix-free, and the effects stay in tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import clamp, or_zero
from tillhouse.functions.orders import is_delivered
from tillhouse.operators.models import NotConvergedError
from tillhouse.session import cached
from tillhouse.sources.workspace import materialize

MAX_DELIVERY_DAYS = 90

# Convergence tolerance for the residual norm, relative to its initial value.
_TOLERANCE = 1e-10
_MAX_PASSES = 200


def delay_attribution(
    fact: DataFrame, items: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Compute mean delivery days per seller and per state, raw and adjusted for the other factor.

    A delivered order counts as one observation for each of its sellers. `penalty` shrinks each
    effect toward zero, equivalent to adding that many pseudo-observations at the mean.
    """
    cells = materialize(_aggregate_seller_state_cells(fact, items), "delivery-cells")
    global_mean = cells.agg(F.sum("days") / F.sum("observations")).first()[0]
    cells = cells.withColumn(
        "excess", F.col("days") - F.lit(global_mean) * F.col("observations")
    )
    with cached(
        cells.repartition("seller_id").sortWithinPartitions("seller_id")
    ) as by_seller:
        state_effects = _solve_state_effects(by_seller, penalty)

    observations = F.sum("observations")
    residual_days = F.sum(F.col("excess") - F.col("observations") * F.col("effect"))
    fitted = cells.join(state_effects, "state")

    def summarize_factor(factor: str, level_col: str, effect: Column) -> DataFrame:
        return fitted.groupBy(
            F.lit(factor).alias("factor"), F.col(level_col).alias("level")
        ).agg(
            observations.alias("observations"),
            (F.sum("days") / observations).alias("raw_days"),
            (F.lit(global_mean) + effect).alias("adjusted_days"),
        )

    sellers = summarize_factor(
        "seller", "seller_id", residual_days / (observations + penalty)
    )
    return sellers.unionByName(
        summarize_factor("state", "state.customer_state", F.max("effect"))
    )


def _aggregate_seller_state_cells(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Sum observations and delivery days per seller and state. The `state` struct makes joins null-safe."""
    shipments = (
        items.filter(F.isnotnull("seller_id"))
        .select("order_id", "seller_id")
        .distinct()
    )
    return (
        fact.filter(is_delivered() & F.col("delivery_days").isNotNull())
        .groupBy("order_id", "customer_state")
        .agg(
            F.count("*").alias("observations"),
            F.sum(clamp(F.col("delivery_days"), 0, MAX_DELIVERY_DAYS)).alias("days"),
        )
        .join(shipments, "order_id")
        .groupBy("seller_id", F.struct("customer_state").alias("state"))
        .agg(F.sum("observations").alias("observations"), F.sum("days").alias("days"))
    )


def _compute_state_residuals(
    cells: DataFrame, days: Column, penalty: float
) -> DataFrame:
    """Remove seller effects from each cell's `days` and sum the residuals per state as `left`."""
    seller_window = Window.partitionBy("seller_id")
    observations = F.col("observations")
    explained_days = (
        observations
        * F.sum(days).over(seller_window)
        / (F.sum(observations).over(seller_window) + penalty)
    )
    return (
        cells.withColumn("left", days - explained_days)
        .groupBy("state")
        .agg(
            F.sum("left").alias("left"), (F.sum(observations) + penalty).alias("weight")
        )
    )


def _solve_state_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve for state effects by conjugate gradient, preconditioned by per-state observation counts."""
    effect, residual, direction, response, weight = map(
        F.col, ("effect", "residual", "direction", "response", "weight")
    )
    states = materialize(
        _compute_state_residuals(cells, F.col("excess"), penalty).select(
            "state",
            F.lit(0.0).alias("effect"),
            F.col("left").alias("residual"),
            (F.col("left") / weight).alias("direction"),
        ),
        "state-effects",
    )
    products = {
        "size": residual * residual / weight,
        "curvature": direction * response,
        "overlap": residual * response / weight,
        "reach": response * response / weight,
    }
    initial_norm_sq = None
    for _ in range(_MAX_PASSES):
        cells_with_direction = cells.join(states, "state")
        responses = materialize(
            _compute_state_residuals(
                cells_with_direction, direction * F.col("observations"), penalty
            )
            .join(states, "state")
            .withColumn("response", F.col("left") + penalty * direction),
            "state-effects",
        )
        sums = responses.agg(
            *[or_zero(F.sum(products[name])).alias(name) for name in products]
        ).first()
        if sums.curvature <= 0:
            return states.select("state", "effect")
        step_size = sums.size / sums.curvature
        next_norm_sq = max(
            sums.size - 2 * step_size * sums.overlap + step_size**2 * sums.reach, 0.0
        )
        next_residual = residual - step_size * response
        states = responses.select(
            "state",
            (effect + step_size * direction).alias("effect"),
            next_residual.alias("residual"),
            (next_residual / weight + next_norm_sq / sums.size * direction).alias(
                "direction"
            ),
        )
        initial_norm_sq = initial_norm_sq or sums.size
        if next_norm_sq <= initial_norm_sq * _TOLERANCE**2:
            return states.select("state", "effect")
    raise NotConvergedError(
        f"The delivery effects did not settle in {_MAX_PASSES} passes"
    )
