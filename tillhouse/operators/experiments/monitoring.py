"""Experiments over time. Exposures are totalled by day or week first; windows see only those rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio, integer_divide
from tillhouse.operators.experiments.design import DEFAULT_DESIGN, ExperimentDesign
from tillhouse.operators.experiments.readout import (
    arm_totals,
    conversion_test,
    results_from_totals,
    split_test,
    aggregate_arm_totals,
)


def _aggregate_daily_totals(exposures: DataFrame) -> DataFrame:
    return aggregate_arm_totals(
        exposures, ["experiment_name", F.to_date("exposed_at").alias("exposure_date")]
    )


def _sum_arm_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in arm_totals()]


def check_sample_ratio(
    exposures: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """The split test for every day of an experiment, and overall in a row with a null date."""
    keys = ["experiment_name", "exposure_date"]
    return (
        _aggregate_daily_totals(exposures)
        .groupingSets([keys, ["experiment_name"]], *keys)
        .agg(*_sum_arm_totals())
        .withColumn("test", split_test(design))
        .select(*keys, "control_users", "treatment_users", "test.*")
    )


def interim_looks(
    exposures: DataFrame,
    looks: int = 8,
    days_apart: int = 7,
    alpha: float = DEFAULT_DESIGN.alpha,
) -> DataFrame:
    """The cumulative conversion test at each planned look. The last look covers all that remains.

    Each look spends an equal part of `alpha`, so that stopping at the first crossing keeps the
    overall false alarm rate within it.
    """
    experiment = Window.partitionBy("experiment_name")
    age = F.datediff("exposure_date", F.min("exposure_date").over(experiment))
    first_seen = F.least(integer_divide(age, days_apart).cast("int") + 1, F.lit(looks))
    first_crossing = F.min(F.when(F.col("crossed"), F.col("look"))).over(experiment)
    return (
        _aggregate_daily_totals(exposures)
        .withColumn("first_seen", first_seen)
        .withColumn("look", F.explode(F.sequence("first_seen", F.lit(looks))))
        .groupBy("experiment_name", "look")
        .agg(*_sum_arm_totals())
        .withColumn("test", conversion_test(alpha / looks))
        .select(
            "experiment_name",
            "look",
            "control_users",
            "treatment_users",
            "test.absolute_lift",
            "test.z_score",
            "test.p_value",
            F.col("test.significant").eqNullSafe(True).alias("crossed"),
        )
        .withColumn("stop_here", F.col("look").eqNullSafe(first_crossing))
    )


def compute_weekly_results(
    exposures: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """The nested result as it stood at the end of each `week` (named by its Monday) with exposures."""
    week = F.trunc(F.to_date("exposed_at"), "week").alias("week")
    so_far = Window.partitionBy("experiment_name").orderBy("week")
    running = {name: F.sum(name).over(so_far) for name in arm_totals()}
    totals = aggregate_arm_totals(exposures, ["experiment_name", week]).withColumns(
        running
    )
    return results_from_totals(totals, design)


def build_decision_panel(results: DataFrame) -> DataFrame:
    """Per experiment: its latest weekly result, and the BI lift measures over all its results.

    The measures compare the highest rate that each arm reached, even in different weeks.
    """
    best_control = F.max("primary_metric.control_rate")
    best_lift = F.max("primary_metric.treatment_rate") - best_control
    headlines = (
        "decision",
        "primary_metric.absolute_lift",
        "primary_metric.p_value",
        "sample_ratio_mismatch.srm_detected",
    )
    return results.groupBy("experiment_name").agg(
        F.count("*").alias("runs"),
        F.max("week").alias("latest_week"),
        *[F.max_by(path, "week").alias(path.rpartition(".")[2]) for path in headlines],
        best_lift.alias("measure_absolute_lift"),
        ratio(best_lift, best_control).alias("measure_relative_lift"),
    )
