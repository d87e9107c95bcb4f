"""Cleaning, outlier profiling and data quality audits for the raw exposure log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import pass_or_fail
from tillhouse.functions.numbers import or_zero, ratio
from tillhouse.functions.parsing import parse_number
from tillhouse.operators.columns import require_columns
from tillhouse.operators.experiments.design import (
    ARMS,
    CONTROL,
    MEASURE_RULES,
    TREATMENT,
    arm_name,
)
from tillhouse.operators.measures import aggregate_grains
from tillhouse.sources.schemas import EXPOSURES


def is_valid_exposure() -> Column:
    """Return whether a log row has an exposure id and belongs to one of the two arms."""
    return F.col("exposure_id").isNotNull() & F.col("variant").isin(*ARMS)


def deduplicate_exposures(exposure_log: DataFrame) -> DataFrame:
    """Return the first valid log row per exposure, with measures parsed to numbers or null.

    Each column uses a separate aggregate, with a numeric type where possible. This lets Spark
    prune unused columns and use hash aggregation instead of sort aggregation.
    """
    require_columns(
        exposure_log, set(EXPOSURES.columns) - {"logged_at"}, EXPOSURES.name
    )
    columns = {
        "customer_unique_id": F.col("customer_unique_id"),
        "customer_state": F.col("customer_state"),
        "variant": F.col("variant") == TREATMENT,
        "exposed_at": F.col("exposed_at"),
        "converted": F.col("converted").eqNullSafe(1).cast("int"),
        **{name: parse_number(F.trim(name)) for name in MEASURE_RULES},
    }
    return (
        exposure_log.filter(is_valid_exposure())
        .groupBy("experiment_name", "exposure_id")
        .agg(
            *[F.min_by(value, "log_id").alias(name) for name, value in columns.items()]
        )
        .withColumn("variant", arm_name(F.col("variant")))
    )


def clean_exposures(exposure_log: DataFrame) -> DataFrame:
    """Deduplicate exposures, impute missing measures and clip outliers."""
    cleaned_measures = {
        name: rule.clean(F.col(name)) for name, rule in MEASURE_RULES.items()
    }
    return deduplicate_exposures(exposure_log).withColumns(cleaned_measures)


def outlier_profile(exposure_log: DataFrame) -> DataFrame:
    """Count the values that `clean_exposures` imputes or clips, per arm and measure."""
    measure_counts = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("users"),
            F.count_if(F.col(name).isNull()).alias("imputed"),
            F.count_if(F.col(name) < rule.low).alias("clipped_low"),
            F.count_if(F.col(name) > rule.high).alias("clipped_high"),
        )
        for name, rule in MEASURE_RULES.items()
    ]
    return (
        deduplicate_exposures(exposure_log)
        .groupBy("experiment_name", "variant")
        .agg(F.array(*measure_counts).alias("measures"))
        .select("experiment_name", "variant", F.inline("measures"))
        .withColumn("imputed_share", ratio("imputed", "users"))
        .withColumn(
            "clipped_share",
            ratio(F.col("clipped_low") + F.col("clipped_high"), "users"),
        )
    )


def exposure_audit(exposure_log: DataFrame) -> DataFrame:
    """Count redeliveries, missing and duplicate ids, and units seen in both arms, per experiment."""
    variant = F.col("variant")
    entries = exposure_log.groupBy(
        "experiment_name", "log_id", "exposure_id", "customer_unique_id", "variant"
    ).agg(F.count("*").alias("deliveries"))
    unit_stats = aggregate_grains(
        entries,
        {
            "exposure": ["experiment_name", "exposure_id"],
            "customer": ["experiment_name", "customer_unique_id"],
        },
        [
            F.count("*").alias("entries"),
            F.sum(F.col("deliveries") - 1).alias("redeliveries"),
            (F.count("*") - F.count_if(variant.isin(*ARMS))).alias("unknown_variants"),
            (F.bool_or(variant == CONTROL) & F.bool_or(variant == TREATMENT)).alias(
                "both_arms"
            ),
        ],
    )

    def sum_at_exposure_grain(count: Column) -> Column:
        return or_zero(F.sum(F.when(F.col("grain") == "exposure", count)))

    has_exposure_id = F.isnotnull("exposure_id")
    has_customer_id = F.isnotnull("customer_unique_id")
    audit = unit_stats.groupBy("experiment_name").agg(
        sum_at_exposure_grain(F.col("redeliveries")).alias("redelivered_rows"),
        sum_at_exposure_grain(F.col("entries")).alias("log_rows"),
        sum_at_exposure_grain(F.when(~has_exposure_id, F.col("entries"))).alias(
            "missing_ids"
        ),
        sum_at_exposure_grain(F.col("unknown_variants")).alias("unknown_variants"),
        F.count_if(has_exposure_id & (F.col("entries") > 1)).alias("duplicate_ids"),
        F.count_if(has_exposure_id & F.col("both_arms")).alias("conflicting_ids"),
        F.count_if(has_customer_id & F.col("both_arms")).alias("crossover_customers"),
    )
    has_valid_ids = F.col("missing_ids") + F.col("duplicate_ids") == 0
    return audit.withColumn("status", pass_or_fail(has_valid_ids))
