"""Experiment results and ship decisions, derived from per-arm totals computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.inference import (
    PROPORTION_TEST_TYPE,
    SAMPLE_RATIO_TEST_TYPE,
    proportion_test,
    sample_ratio_test,
    upper_p_value,
)
from tillhouse.functions.numbers import or_zero, ratio, sample_variance
from tillhouse.operators.experiments.design import (
    ARMS,
    CONTROL,
    DEFAULT_DESIGN,
    TREATMENT,
    ExperimentDesign,
    when_in_arm,
)

SHIP = "SHIP"
HOLD = "HOLD"
BY_EXPERIMENT = ("experiment_name",)

# Sign of a harmful change in each guardrail metric.
GUARDRAIL_HARM_DIRECTIONS = {"payment_value": -1, "delivery_days": 1}

RESULT_SCHEMA = f"""
    experiment_name string,
    alpha double,
    primary_metric {PROPORTION_TEST_TYPE},
    sample_ratio_mismatch {SAMPLE_RATIO_TEST_TYPE},
    guardrails struct<
        control_average_order_value: double, treatment_average_order_value: double,
        absolute_aov_change: double,
        control_average_delivery_days: double, treatment_average_delivery_days: double>,
    decision string
"""


def arm_totals() -> dict[str, Column]:
    """Return per-arm aggregates such as `control_users`. They are additive, so days roll up to weeks."""
    measures = {
        "users": F.lit(1),
        "conversions": "converted",
        "order_value": "payment_value",
        "delivery_days": "delivery_days",
    }
    return {
        f"{arm}_{name}": or_zero(F.sum(when_in_arm(arm, value))).alias(f"{arm}_{name}")
        for name, value in measures.items()
        for arm in ARMS
    }


def aggregate_arm_totals(exposures: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    return exposures.groupBy(*by).agg(*arm_totals().values())


def conversion_test(alpha: float) -> Column:
    """Apply `proportion_test` to a row of arm totals."""
    counts = [
        F.col(f"{arm}_{name}") for arm in ARMS for name in ("conversions", "users")
    ]
    return proportion_test(*counts, alpha)


def split_test(design: ExperimentDesign) -> Column:
    """Apply `sample_ratio_test` to a row of arm totals, using the design's planned treatment share."""
    user_counts = [F.col(f"{arm}_users") for arm in ARMS]
    return sample_ratio_test(
        *user_counts, design.treatment_share, design.mismatch_alpha
    )


def mean_difference(value: Column | str) -> Column:
    """Return an aggregate for the treatment mean minus the control mean."""
    return F.avg(when_in_arm(TREATMENT, value)) - F.avg(when_in_arm(CONTROL, value))


def difference_standard_error(value: Column | str) -> Column:
    """Return an aggregate for the unpooled standard error of `mean_difference`."""
    arm_values = [when_in_arm(arm, value) for arm in ARMS]
    return F.sqrt(
        sum(ratio(sample_variance(values), F.count(values)) for values in arm_values)
    )


def variant_summary(
    exposures: DataFrame, by: Sequence[str] = BY_EXPERIMENT
) -> DataFrame:
    """Compute the sample size, conversion rate and guardrail means of each arm that has exposures."""
    return exposures.groupBy(*by, "variant").agg(
        F.count("*").alias("users"),
        F.sum("converted").alias("conversions"),
        F.avg("converted").alias("conversion_rate"),
        F.avg("payment_value").alias("average_order_value"),
        F.avg("delivery_days").alias("average_delivery_days"),
    )


def conversion_ztest(
    exposures: DataFrame,
    by: Sequence[str] = BY_EXPERIMENT,
    alpha: float = DEFAULT_DESIGN.alpha,
) -> DataFrame:
    """Return the ten conversion z-test metrics per group. All are null if either arm is empty."""
    test_results = aggregate_arm_totals(exposures, by).withColumn(
        "test", conversion_test(alpha)
    )
    return test_results.select(*by, "test.*")


def results_from_totals(
    totals: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Replace the arm totals of each row with the nested result that `RESULT_SCHEMA` describes.

    The decision is `SHIP` if conversion increases significantly with no sample ratio mismatch.
    Guardrail means are informational here; `guardrail_test` enforces the guardrails.
    """

    def arm_mean(arm: str, measure: str) -> Column:
        return ratio(f"{arm}_{measure}", f"{arm}_users").alias(
            f"{arm}_average_{measure}"
        )

    guardrails = F.struct(
        *[arm_mean(arm, "order_value") for arm in ARMS],
        (arm_mean(TREATMENT, "order_value") - arm_mean(CONTROL, "order_value")).alias(
            "absolute_aov_change"
        ),
        *[arm_mean(arm, "delivery_days") for arm in ARMS],
    )
    has_significant_lift = F.col("primary_metric.significant") & (
        F.col("primary_metric.absolute_lift") > 0
    )
    decision = F.when(
        has_significant_lift & ~F.col("sample_ratio_mismatch.srm_detected"), SHIP
    ).otherwise(HOLD)
    result_columns = {
        "alpha": F.lit(design.alpha),
        "primary_metric": conversion_test(design.alpha),
        "sample_ratio_mismatch": split_test(design),
        "guardrails": guardrails,
    }
    return (
        totals.withColumns(result_columns)
        .withColumn("decision", decision)
        .drop(*arm_totals())
    )


def compute_experiment_results(
    exposures: DataFrame,
    design: ExperimentDesign = DEFAULT_DESIGN,
    by: Sequence[str] = BY_EXPERIMENT,
) -> DataFrame:
    """Compute one nested result per group. A group with an empty arm has no test result and gets `HOLD`."""
    return results_from_totals(aggregate_arm_totals(exposures, by), design)


def flatten_results(results: DataFrame) -> DataFrame:
    """Flatten each nested result into a single row for tables and dashboards."""
    return results.select(
        "experiment_name",
        "alpha",
        "primary_metric.*",
        "sample_ratio_mismatch.chi_square",
        F.col("sample_ratio_mismatch.p_value").alias("srm_p_value"),
        "sample_ratio_mismatch.srm_detected",
        "guardrails.*",
        "decision",
    )


def guardrail_test(
    exposures: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Run a one-sided test per guardrail, and override the decision with `HOLD` if any deteriorated."""

    def compare_arms(guardrail: str, harm_direction: int) -> Column:
        return F.struct(
            F.lit(guardrail).alias("guardrail"),
            mean_difference(guardrail).alias("difference"),
            ratio(
                mean_difference(guardrail), difference_standard_error(guardrail)
            ).alias("z_score"),
            F.lit(harm_direction).alias("harm"),
        )

    def with_test_result(comparison: Column) -> Column:
        p_value = upper_p_value(comparison["z_score"] * comparison["harm"])
        has_deteriorated = (p_value < design.alpha).eqNullSafe(True)
        return comparison.withField("p_value", p_value).withField(
            "deteriorated", has_deteriorated
        )

    comparisons = F.array(
        *[compare_arms(*guardrail) for guardrail in GUARDRAIL_HARM_DIRECTIONS.items()]
    )
    totals = exposures.groupBy("experiment_name").agg(
        *arm_totals().values(), comparisons.alias("comparisons")
    )
    any_deteriorated = F.exists("tests", lambda test: test["deteriorated"])
    return (
        results_from_totals(totals, design)
        .withColumn("tests", F.transform("comparisons", with_test_result))
        .select(
            "experiment_name",
            F.inline_outer("tests"),
            F.when(any_deteriorated, HOLD)
            .otherwise(F.col("decision"))
            .alias("final_decision"),
        )
        .drop("harm")
    )
