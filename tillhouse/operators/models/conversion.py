"""Covariate-adjusted conversion rates, from one logistic regression per experiment.

MLlib would fit the experiments sequentially. Here, each Newton step computes the gradients and
Hessians for all experiments in one aggregation, and coefficients stay in a table between steps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.linear import solve
from tillhouse.functions.numbers import logistic, has_multiple_values
from tillhouse.operators.columns import union_all
from tillhouse.operators.experiments.design import TREATMENT
from tillhouse.operators.models import NotConvergedError
from tillhouse.sources.workspace import materialize

# Scale each covariate by its typical magnitude so one ridge penalty suits all coefficients.
COVARIATE_UNITS = {"payment_value": 100, "freight_value": 100, "delivery_days": 10}
INPUTS = ("constant", "treated", *COVARIATE_UNITS)

# Newton's method converges quadratically: the remaining error is roughly the last step squared.
_STEP_TOLERANCE = 1e-5
_MAX_STEPS = 100


def _log_odds(overrides: Mapping[str, float] | None = None) -> Column:
    values = [(overrides or {}).get(name, F.col(name)) for name in INPUTS]
    return sum(
        F.col("coefficients")[index] * value for index, value in enumerate(values)
    )


def _log_loss() -> Column:
    negative_margin = F.col("log_odds") * (1 - 2 * F.col("converted"))
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )


def conversion_model(exposures: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate the treatment odds ratio and adjusted rates for each experiment with both arms.

    An arm's adjusted rate is the mean predicted probability with all users assigned to that arm. The
    ridge penalty includes the intercept, so experiments with no conversions still have a finite fit.
    """
    training_df = materialize(
        exposures.select(
            "experiment_name",
            "converted",
            F.lit(1.0).alias("constant"),
            (F.col("variant") == TREATMENT).cast("double").alias("treated"),
            *[
                (F.col(name) / scale).alias(name)
                for name, scale in COVARIATE_UNITS.items()
            ],
        ),
        "conversion-inputs",
    )
    treatment_coefficient = F.col("coefficients")[INPUTS.index("treated")]
    return (
        _with_log_odds(training_df, _fit(training_df, penalty))
        .groupBy("experiment_name")
        .agg(
            F.count("*").alias("users"),
            F.exp(F.max(treatment_coefficient)).alias("treatment_odds_ratio"),
            F.avg(logistic(_log_odds({"treated": 0.0}))).alias("adjusted_control_rate"),
            F.avg(logistic(_log_odds({"treated": 1.0}))).alias(
                "adjusted_treatment_rate"
            ),
            F.avg(_log_loss()).alias("log_loss"),
        )
    )


def _with_log_odds(df: DataFrame, models: DataFrame) -> DataFrame:
    return df.join(models, "experiment_name").withColumn("log_odds", _log_odds())


def _fit(training_df: DataFrame, penalty: float) -> DataFrame:
    """Fit `coefficients` for each experiment with both arms, starting from its overall log-odds."""
    conversions = F.sum("converted")
    zeros = [F.lit(0.0)] * len(INPUTS)
    initial_intercept = F.log((conversions + 1) / (F.count("*") - conversions + 1))
    initial_models = training_df.groupBy("experiment_name").agg(
        F.array(initial_intercept, *zeros[1:]).alias("coefficients"),
        F.array(*zeros).alias("step"),
        F.lit(float("inf")).alias("objective"),
        has_multiple_values(F.col("treated")).alias("both_arms"),
    )
    models = materialize(initial_models.filter("both_arms"), "conversion-fit")
    aggregates, updates = _newton_step(penalty)
    exceeds_tolerance = F.exists("step", lambda delta: F.abs(delta) > _STEP_TOLERANCE)
    converged = []
    for _ in range(_MAX_STEPS):
        predictions = _with_log_odds(training_df, models).withColumn(
            "chance", logistic(F.col("log_odds"))
        )
        totals = (
            predictions.groupBy("experiment_name")
            .agg(*aggregates)
            .join(models, "experiment_name")
        )
        models = materialize(
            totals.select("experiment_name", *updates), "conversion-fit"
        )
        converged.append(models.filter(~exceeds_tolerance))
        models = models.filter(exceeds_tolerance)
        if models.isEmpty():
            return union_all(converged)
    raise NotConvergedError(
        f"The conversion model did not settle in {_MAX_STEPS} steps"
    )


def _newton_step(penalty: float) -> tuple[list[Column], list[Column]]:
    """Build the per-experiment aggregates and update expressions for one Newton step.

    If the previous step increased the objective, backtrack by half of that step instead.
    """
    probability = F.col("chance")
    coefficients = F.col("coefficients")
    features = [F.col(name) for name in INPUTS]

    def build_hessian_row(i: int) -> Column:
        products = [
            features[min(i, j)] * features[max(i, j)] for j in range(len(features))
        ]
        entries = [
            F.sum(probability * (1 - probability) * product) for product in products
        ]
        entries[i] += penalty
        return F.array(*entries)

    gradient = [
        F.sum((F.col("converted") - probability) * feature) for feature in features
    ]
    aggregates = [
        F.array(*map(build_hessian_row, range(len(features)))).alias("curvature"),
        F.array(*gradient).alias("slope"),
        F.sum(_log_loss()).alias("loss"),
    ]

    augmented_matrix = F.transform(
        "curvature",
        lambda row, i: F.array_append(
            row, F.col("slope")[i] - penalty * coefficients[i]
        ),
    )
    squared_norm = F.aggregate(coefficients, F.lit(0.0), lambda acc, x: acc + x * x)
    objective = F.col("loss") + penalty * squared_norm / 2
    should_backtrack = objective > F.col("objective") * (1 + 1e-9)
    step = F.when(
        should_backtrack, F.transform("step", lambda delta: delta / 2)
    ).otherwise(solve(augmented_matrix))
    direction = F.when(should_backtrack, -1.0).otherwise(1.0)
    next_coefficients = F.zip_with(
        coefficients, step, lambda value, delta: value + direction * delta
    )
    best_objective = F.least(objective, F.col("objective"))
    return aggregates, [
        next_coefficients.alias("coefficients"),
        step.alias("step"),
        best_objective.alias("objective"),
    ]
