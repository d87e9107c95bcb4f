"""Additional experiment analyses: customer-level tests, segment lift, secondary metrics and CUPED."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.inference import two_sided_p_value
from tillhouse.functions.numbers import (
    or_zero,
    ratio,
    sample_variance,
    has_multiple_values,
)
from tillhouse.operators.experiments.design import (
    ARMS,
    CONTROL,
    DEFAULT_DESIGN,
    MEASURE_RULES,
    TREATMENT,
    when_in_arm,
)
from tillhouse.operators.experiments.readout import (
    conversion_test,
    difference_standard_error,
    mean_difference,
    aggregate_arm_totals,
)
from tillhouse.operators.keys import join_aggregate
from tillhouse.sources.workspace import materialize


def customer_level_test(
    exposures: DataFrame, alpha: float = DEFAULT_DESIGN.alpha
) -> DataFrame:
    """Run the conversion test counting each customer once, since their exposures are not independent.

    Anonymous exposures and customers exposed to both arms are reported but excluded from the test.
    """
    participants = exposures.groupBy("experiment_name", "customer_unique_id").agg(
        *[F.count_if(F.col("variant") == arm).alias(arm) for arm in ARMS],
        (F.max("converted") == 1).alias("converted"),
    )
    has_customer_id = F.isnotnull("customer_unique_id")
    exposure_count = F.col(CONTROL) + F.col(TREATMENT)
    only_in_arm = {
        arm: has_customer_id & (F.col(arm) == exposure_count) for arm in ARMS
    }
    totals = participants.groupBy("experiment_name").agg(
        or_zero(F.sum(F.when(~has_customer_id, exposure_count))).alias(
            "anonymous_exposures"
        ),
        F.count_if(has_customer_id & (F.least(*ARMS) > 0)).alias("crossover_customers"),
        *[F.count_if(only_in_arm[arm]).alias(f"{arm}_users") for arm in ARMS],
        *[
            F.count_if(only_in_arm[arm] & F.col("converted")).alias(
                f"{arm}_conversions"
            )
            for arm in ARMS
        ],
    )
    return (
        totals.withColumn("test", conversion_test(alpha))
        .select(
            "experiment_name",
            "anonymous_exposures",
            "crossover_customers",
            *[F.col(f"{arm}_users").alias(f"{arm}_customers") for arm in ARMS],
            "test.*",
        )
        .drop("relative_lift", "standard_error", "z_score")
    )


def _with_adjusted_p_values(
    test_results: DataFrame, tiebreaker_column: str
) -> DataFrame:
    """Add Holm (`holm_p`) and Benjamini-Hochberg (`bh_p`) adjustments of each experiment's non-null p-values.

    Assumes a small number of tests per experiment.
    """
    rank_window = Window.partitionBy("experiment_name").orderBy(
        F.asc_nulls_last("p_value"), tiebreaker_column
    )
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, 0)
    following_window = rank_window.rowsBetween(0, Window.unboundedFollowing)
    p_value = F.col("p_value")
    rank = F.row_number().over(rank_window)
    count = F.count(p_value).over(Window.partitionBy("experiment_name"))
    monotone_p = {
        "holm_p": F.max("holm_p").over(preceding_window),
        "bh_p": F.min("bh_p").over(following_window),
    }
    return test_results.withColumns(
        {"holm_p": (count - rank + 1) * p_value, "bh_p": count * p_value / rank}
    ).withColumns(
        {
            column: F.when(p_value.isNotNull(), F.least(value, F.lit(1.0)))
            for column, value in monotone_p.items()
        }
    )


def _get_post_exposure_orders(
    exposures: DataFrame, fact: DataFrame, window_hours: int
) -> DataFrame:
    """Return each participant's order totals within the post-exposure window.

    Anonymous participants and those exposed to both arms have a null `variant`.
    """
    participant_keys = ["experiment_name", "customer_unique_id"]
    is_eligible = F.isnotnull("customer_unique_id") & ~has_multiple_values(
        F.col("variant") == CONTROL
    )
    variant = F.when(F.bool_or(F.col("variant") == CONTROL), CONTROL).otherwise(
        TREATMENT
    )
    participants = exposures.groupBy(*participant_keys).agg(
        F.when(is_eligible, variant).alias("variant"),
        F.min("exposed_at").alias("since"),
    )
    participants = materialize(participants, "people")
    purchased_at = F.col("order_purchase_timestamp")
    exposed_at = F.col("since")
    outcomes = (
        participants.filter(F.isnotnull("variant"))
        .join(fact, "customer_unique_id")
        .filter(
            (purchased_at >= exposed_at)
            & (
                purchased_at
                < exposed_at + F.make_dt_interval(hours=F.lit(window_hours))
            )
        )
        .groupBy(*participant_keys, "order_id")
        .agg(
            F.sum("payment_value").alias("paid"),
            F.bool_or(F.col("delivered_on_time") == 0).alias("late"),
        )
        .groupBy(*participant_keys)
        .agg(
            F.count("*").alias("orders"),
            F.sum("paid").alias("revenue"),
            F.count_if("late").alias("late_orders"),
        )
    )
    return participants.join(outcomes, participant_keys, "left")


def evaluate_secondary_metrics(
    exposures: DataFrame, fact: DataFrame, window_hours: int = 720
) -> DataFrame:
    """Test each experiment's effect on post-exposure orders, revenue and late orders.

    Uses the same analysis units as `customer_level_test`. Orders are counted for `window_hours` from
    a customer's first exposure, and Holm's method corrects for testing three metrics at once.
    """
    metrics = [
        or_zero(name).cast("double").alias(name)
        for name in ("orders", "revenue", "late_orders")
    ]
    participants = _get_post_exposure_orders(exposures, fact, window_hours)
    outcomes = participants.unpivot(
        ["experiment_name", "variant"], metrics, "metric", "value"
    )
    tests = outcomes.groupBy("experiment_name", "metric").agg(
        *[F.count(when_in_arm(arm, "value")).alias(f"{arm}_customers") for arm in ARMS],
        *[F.avg(when_in_arm(arm, "value")).alias(f"{arm}_mean") for arm in ARMS],
        ratio(mean_difference("value"), difference_standard_error("value")).alias(
            "z_score"
        ),
    )
    return _with_adjusted_p_values(
        tests.withColumn("p_value", two_sided_p_value(F.col("z_score"))), "metric"
    ).drop("bh_p")


def compute_segment_lift(
    exposures: DataFrame,
    segment_column: str = "customer_state",
    alpha: float = DEFAULT_DESIGN.alpha,
) -> DataFrame:
    """Run the conversion test in every segment with both arms, correcting for multiple comparisons.

    Within each experiment, Holm p-values control the family-wise error rate and Benjamini-Hochberg
    p-values control the false discovery rate.
    """
    test_results = (
        aggregate_arm_totals(exposures, ["experiment_name", segment_column])
        .filter(F.least("control_users", "treatment_users") > 0)
        .withColumn("test", conversion_test(alpha))
        .select(
            "experiment_name",
            segment_column,
            (F.col("control_users") + F.col("treatment_users")).alias("users"),
            "test.absolute_lift",
            "test.p_value",
        )
    )
    return _with_adjusted_p_values(test_results, segment_column).withColumns(
        {
            "holm_significant": F.col("holm_p") < alpha,
            "bh_significant": F.col("bh_p") < alpha,
        }
    )


def with_prior_spend(exposures: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each exposure's arm and outcome with `prior_spend`, the customer's pre-experiment spend.

    Orders are joined to one row per customer and experiment rather than to the exposures. This avoids
    join fan-out for a reseller with many orders and many exposures.
    """
    participant_keys = ["experiment_name", "customer_unique_id"]
    outcomes = materialize(
        exposures.select(*participant_keys, "variant", "converted", "exposed_at"),
        "outcomes",
    )
    start_times = outcomes.groupBy("experiment_name").agg(
        F.min("exposed_at").alias("started_at")
    )
    participants = outcomes.select(*participant_keys).dropna().distinct()
    prior_spend = (
        join_aggregate(participants, start_times, ["experiment_name"], "inner")
        .join(fact, "customer_unique_id")
        .filter(F.col("order_purchase_timestamp") < F.col("started_at"))
        .groupBy(*participant_keys)
        .agg(F.sum("payment_value").alias("prior_spend"))
    )
    cleaned_spend = MEASURE_RULES["payment_value"].clean(F.col("prior_spend"))
    return join_aggregate(outcomes, prior_spend, participant_keys).withColumn(
        "prior_spend", cleaned_spend
    )


def compute_cuped_lift(
    exposures: DataFrame, covariate: str = "prior_spend"
) -> DataFrame:
    """Compute the lift and its standard error, raw and adjusted for a pre-experiment covariate (CUPED).

    See Deng, Xu, Kohavi and Walker, WSDM 2013. The adjusted outcome is linear in the covariate, so
    its moments follow from those of the inputs and one pass is enough.
    """
    x = F.col(covariate)
    y = F.col("converted").cast("double")
    theta = or_zero(
        F.when(
            has_multiple_values(x) & has_multiple_values(y),
            ratio(F.covar_samp(x, y), F.var_samp(x)),
        )
    )

    def adjusted_mean_variance(arm: str) -> Column:
        arm_x = when_in_arm(arm, x)
        arm_y = when_in_arm(arm, y)
        variance = (
            sample_variance(arm_y)
            - 2 * theta * F.covar_samp(arm_x, arm_y)
            + theta * theta * sample_variance(arm_x)
        )
        return ratio(F.greatest(variance, F.lit(0.0)), F.count(arm_y))

    return (
        exposures.groupBy("experiment_name")
        .agg(
            theta.alias("theta"),
            mean_difference(y).alias("raw_lift"),
            (mean_difference(y) - theta * mean_difference(x)).alias("adjusted_lift"),
            difference_standard_error(y).alias("raw_error"),
            F.sqrt(sum(map(adjusted_mean_variance, ARMS))).alias("adjusted_error"),
        )
        .filter(F.isnotnull("raw_error"))
    )
