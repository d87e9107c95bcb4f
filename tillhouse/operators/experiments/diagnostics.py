"""Experiment validity checks and sample size planning."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import is_hash_below
from tillhouse.functions.inference import critical_value
from tillhouse.functions.numbers import ratio, sample_variance, integer_divide
from tillhouse.operators.experiments.design import (
    ARMS,
    CONTROL,
    DEFAULT_DESIGN,
    MEASURE_RULES,
    ExperimentDesign,
    when_in_arm,
)
from tillhouse.operators.experiments.readout import (
    conversion_test,
    mean_difference,
    split_test,
)
from tillhouse.operators.keys import repartition_for_compute
from tillhouse.sources.workspace import materialize


def covariate_balance(
    exposures: DataFrame,
    covariates: Sequence[str] = tuple(MEASURE_RULES),
    tolerance: float = 0.1,
) -> DataFrame:
    """Compute each covariate's standardised mean difference, or null if its pooled variance is zero."""

    def build_balance_stats(name: str) -> Column:
        pooled_variance = sum(
            sample_variance(when_in_arm(arm, name)) for arm in ARMS
        ) / len(ARMS)
        return F.struct(
            F.lit(name).alias("covariate"),
            *[F.avg(when_in_arm(arm, name)).alias(f"{arm}_mean") for arm in ARMS],
            ratio(mean_difference(name), F.sqrt(pooled_variance)).alias(
                "standardized_difference"
            ),
        )

    return (
        exposures.groupBy("experiment_name")
        .agg(F.array(*map(build_balance_stats, covariates)).alias("covariates"))
        .select("experiment_name", F.inline_outer("covariates"))
        .withColumn("imbalanced", F.abs("standardized_difference") > tolerance)
    )


def aa_calibration(
    exposures: DataFrame,
    num_splits: int = 100,
    design: ExperimentDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Run repeated A/A tests on each control arm with the real assignment hash, and count false positives.

    There is no true effect, so the false positive rate should be close to `alpha`. Rows are hashed
    and partially aggregated within each task; only one total per split and task is shuffled.
    """
    controls = exposures.filter(F.col("variant") == CONTROL)
    # Skip every other seed, because outcomes are sampled with the assignment seed + 1.
    seeds = F.sequence(
        F.lit(design.seed), F.lit(design.seed + 2 * (num_splits - 1)), F.lit(2)
    )
    is_treatment = is_hash_below(
        F.col("exposure_id"), F.col("seed"), design.treatment_share
    )
    arm_filters = dict(zip(ARMS, (~F.col("picked"), F.col("picked"))))
    is_converted = F.col("converted") == 1
    totals = (
        repartition_for_compute(
            controls.select("experiment_name", "exposure_id", "converted"),
            "exposure_id",
        )
        .withColumn("seed", F.explode(seeds))
        .withColumn("picked", is_treatment)
        .groupBy("experiment_name", "seed")
        .agg(
            *[
                F.count_if(in_arm).alias(f"{arm}_users")
                for arm, in_arm in arm_filters.items()
            ],
            *[
                F.count_if(arm_filters[arm] & is_converted).alias(f"{arm}_conversions")
                for arm in ARMS
            ],
        )
    )
    test_results = totals.select(
        "experiment_name",
        conversion_test(design.alpha)["significant"].alias("significant"),
        split_test(design)["srm_detected"].alias("mismatched"),
    )
    return (
        test_results.groupBy("experiment_name")
        .agg(
            F.count("significant").alias("valid_splits"),
            F.count_if("significant").alias("significant_splits"),
            F.count_if(F.isnotnull("significant") & F.col("mismatched")).alias(
                "mismatched_splits"
            ),
        )
        .withColumn("false_positive_rate", ratio("significant_splits", "valid_splits"))
    )


def sample_size_plan(
    exposures: DataFrame,
    segment_col: str = "customer_state",
    design: ExperimentDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Estimate the users per arm and days needed to detect `design.minimum_effect` with a 50/50 split.

    Each segment's baseline rate comes from historical control arms. Its traffic is averaged over
    all days on which any experiment ran.
    """
    totals = exposures.groupBy(segment_col, F.to_date("exposed_at").alias("day")).agg(
        F.count("*").alias("exposures"),
        F.count(when_in_arm(CONTROL, "converted")).alias("controls"),
        F.sum(when_in_arm(CONTROL, "converted")).alias("conversions"),
    )
    daily_traffic = materialize(totals, "daily-traffic")
    segments = (
        daily_traffic.groupBy(segment_col)
        .agg(
            ratio(F.sum("conversions"), F.sum("controls")).alias("baseline_rate"),
            F.sum("exposures").alias("exposures"),
        )
        .filter(F.isnotnull("baseline_rate"))
        .withColumn("days", daily_traffic.agg(F.count_distinct("day")).scalar())
    )
    baseline_rate = F.col("baseline_rate")
    num_exposures = F.col("exposures")
    num_days = F.col("days")
    target_rate = F.least(baseline_rate + design.minimum_effect, F.lit(1.0))
    z_sum = critical_value(design.alpha) + NormalDist().inv_cdf(design.power)
    variance = baseline_rate * (1 - baseline_rate) + target_rate * (1 - target_rate)
    users_per_arm = F.ceil(z_sum**2 * variance / design.minimum_effect**2)
    return segments.select(
        segment_col,
        baseline_rate,
        users_per_arm.alias("users_per_arm"),
        ratio(num_exposures, num_days).alias("daily_exposures"),
        integer_divide(
            2 * users_per_arm * num_days + num_exposures - 1, num_exposures
        ).alias("days_needed"),
    )
