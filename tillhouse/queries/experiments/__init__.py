"""A/B testing queries: a simulated experiment on real orders and analyses of the exposure log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import EmptyArmError
from tillhouse.operators.columns import cast_money_to_double, union_all
from tillhouse.operators.experiments import (
    assignment,
    bootstrap,
    diagnostics,
    exposures,
    monitoring,
    readout,
    refinements,
)
from tillhouse.plans import experiments
from tillhouse.plans.lake import FACT, GOLD
from tillhouse.queries import inputs

# Source table and ID column for each type of randomization unit.
_UNIT_ID_SOURCES = {
    "order": ("shop_orders", "order_id"),
    "customer": ("customers", "customer_unique_id"),
}


def assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order and customer to an arm by hashing its ID."""
    raw_tables = inputs.read_raw_tables(
        spark, data_dir, [table for table, _ in _UNIT_ID_SOURCES.values()]
    )
    units = union_all(
        raw_tables[table].select(
            F.lit(unit_type).alias("unit_type"), F.col(id_col).alias("unit_id")
        )
        for unit_type, (table, id_col) in _UNIT_ID_SOURCES.items()
    )
    return assignment.assign_variants(units.distinct(), "unit_id")


def experiment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its arm, guardrail metrics and a synthetic outcome with known lift."""
    fact = inputs.fact(spark, data_dir, using=["order_items", "payments"])
    return cast_money_to_double(assignment.build_order_assignments(fact))


def experiment_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table and run the simulated experiment on it. Return no rows if an arm is empty."""
    lake = inputs.get_output_lake(spark, output_dir)
    lake.replace_fact(inputs.fact(spark, data_dir))
    try:
        result = experiments.run_order_experiment(
            spark, lake.path(GOLD, FACT), lake.experiment_dir
        )
    except EmptyArmError:
        result = spark.createDataFrame([], readout.RESULT_SCHEMA)
    return readout.flatten_results(result)


def clean_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the exposure log and parse, impute and cap its metrics."""
    return inputs.load_clean_exposures(spark, data_dir)


def exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each experiment for missing IDs, duplicate IDs and units exposed to both arms."""
    return exposures.exposure_audit(inputs.read_exposure_log(spark, data_dir))


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize imputation and outlier capping per metric and arm."""
    return exposures.outlier_profile(inputs.read_exposure_log(spark, data_dir))


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample size, conversion rate and guardrail means of each arm."""
    return readout.variant_summary(inputs.load_clean_exposures(spark, data_dir))


def conversion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's conversion lift, with its z-test p-value and confidence interval."""
    return readout.conversion_ztest(inputs.load_clean_exposures(spark, data_dir))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM), overall and per day."""
    return monitoring.check_sample_ratio(inputs.load_clean_exposures(spark, data_dir))


def experiment_readout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a result document for each logged experiment and return the decisions."""
    readouts_dir = inputs.get_output_lake(spark, output_dir).path(
        GOLD, "experiment_readouts"
    )
    return experiments.publish_readouts(
        inputs.load_clean_exposures(spark, data_dir), readouts_dir
    ).select(
        "experiment_name",
        "primary_metric.absolute_lift",
        "primary_metric.p_value",
        "primary_metric.significant",
        F.col("sample_ratio_mismatch.p_value").alias("srm_p_value"),
        "sample_ratio_mismatch.srm_detected",
        "guardrails.*",
        "decision",
    )


def experiment_decision_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly results for each experiment and build the dashboard's decision panel from them."""
    path = inputs.get_output_lake(spark, output_dir).path(
        GOLD, "weekly_experiment_results"
    )
    weekly_results = experiments.publish_weekly_results(
        inputs.load_clean_exposures(spark, data_dir), path
    )
    return monitoring.build_decision_panel(weekly_results)


def guardrail_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether treatment reduces order value or increases delivery time, either of which blocks launch."""
    return readout.guardrail_test(inputs.load_clean_exposures(spark, data_dir))


def interim_looks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight weekly interim analyses per experiment and identify the first that allows early stopping."""
    return monitoring.interim_looks(inputs.load_clean_exposures(spark, data_dir))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check covariate balance between arms for basket value, freight and promised delivery days."""
    return diagnostics.covariate_balance(inputs.load_clean_exposures(spark, data_dir))


def aa_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate false positive rates by running A/A tests on each control arm."""
    return diagnostics.aa_calibration(inputs.load_clean_exposures(spark, data_dir))


def sample_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sample size and number of days required for a new test in each customer state."""
    return diagnostics.sample_size_plan(inputs.load_clean_exposures(spark, data_dir))


def customer_level_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion test with customers, rather than checkout attempts, as the unit of analysis."""
    return refinements.customer_level_test(inputs.load_clean_exposures(spark, data_dir))


def segment_lift_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's lift per customer state, corrected for multiple comparisons."""
    return refinements.compute_segment_lift(
        inputs.load_clean_exposures(spark, data_dir)
    )


def experiment_secondary_metrics(
    spark: SparkSession, data_dir: str, window_hours: int = 720
) -> DataFrame:
    """Estimate each experiment's effect on post-exposure orders, revenue and late deliveries."""
    fact = inputs.fact(spark, data_dir, using=["payments"])
    return refinements.evaluate_secondary_metrics(
        inputs.load_clean_exposures(spark, data_dir), fact, window_hours
    )


def cuped_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's CUPED-adjusted lift, using prior customer spend to reduce variance."""
    cleaned_exposures = inputs.load_clean_exposures(spark, data_dir)
    fact = inputs.fact(spark, data_dir, using=["payments"])
    return refinements.compute_cuped_lift(
        refinements.with_prior_spend(cleaned_exposures, fact)
    )


def bootstrap_order_value_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each experiment's effect on order value."""
    return bootstrap.bootstrap_interval(inputs.load_clean_exposures(spark, data_dir))
