"""Bootstrap confidence intervals for a difference in means, for data too skewed for a normal approximation.

Each resample is represented as a count per distinct value, so rows are never copied.
An arm's draws are first allocated across shards of its values and then, in parallel, across the
values in each shard. Both steps are multinomial, so the bootstrap is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio
from tillhouse.operators.experiments.design import (
    ARMS,
    CONTROL,
    DEFAULT_DESIGN,
    TREATMENT,
    ExperimentDesign,
    when_in_arm,
)
from tillhouse.operators.keys import join_aggregate, repartition_for_compute
from tillhouse.sources.workspace import materialize

_ARM_KEYS = ["experiment_name", "variant"]
_SHARD_KEYS = [*_ARM_KEYS, "shard"]


def bootstrap_interval(
    exposures: DataFrame,
    measure: str = "payment_value",
    num_resamples: int = 1_000,
    design: ExperimentDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute the percentile confidence interval for the treatment mean minus the control mean.

    Experiments with fewer than two rows in either arm are omitted. Sampling depends only on
    `design.seed` and the data, so results are deterministic across reruns and retries.
    """
    histogram = materialize(
        exposures.groupBy(*_ARM_KEYS, F.col(measure).alias("value")).agg(
            F.count("*").alias("rows")
        ),
        "histogram",
    )
    user_counts = {arm: F.sum(when_in_arm(arm, "rows")) for arm in ARMS}
    means = {
        arm: ratio(F.sum(when_in_arm(arm, "rows") * F.col("value")), user_counts[arm])
        for arm in ARMS
    }
    observed = histogram.groupBy("experiment_name").agg(
        *[user_counts[arm].alias(f"{arm}_users") for arm in ARMS],
        (means[TREATMENT] - means[CONTROL]).alias("difference"),
    )
    # Unlike floating-point sums, decimal sums do not depend on the order in which shards arrive.
    contribution = F.col("part").cast("decimal(27,12)")
    difference = F.sum(when_in_arm(TREATMENT, contribution)) - F.sum(
        when_in_arm(CONTROL, contribution)
    )
    intervals = (
        _resample_shards(histogram, num_resamples, design.seed)
        .groupBy("experiment_name", "resample")
        .agg(difference.cast("double").alias("resampled"))
        .groupBy("experiment_name")
        .agg(
            F.percentile("resampled", design.alpha / 2).alias("ci_low"),
            F.percentile("resampled", 1 - design.alpha / 2).alias("ci_high"),
        )
    )
    testable = observed.where(
        (F.col("control_users") > 1) & (F.col("treatment_users") > 1)
    )
    return testable.join(intervals, "experiment_name")


def _resample_shards(histogram: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Return each shard's contribution (`part`) to its arm's mean for every resample."""
    # Shard size and shard count both scale with the square root of the number of distinct values.
    shard_counts = histogram.groupBy(*_ARM_KEYS).agg(
        F.ceil(F.sqrt(F.count("*")) / 16).alias("shards")
    )
    sharded_histogram = join_aggregate(histogram, shard_counts, _ARM_KEYS).withColumn(
        "shard", F.pmod(F.xxhash64("value"), F.col("shards"))
    )
    shard_metadata = (
        sharded_histogram.groupBy(*_SHARD_KEYS)
        .agg(F.sum("rows").alias("size"))
        .groupBy(*_ARM_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("shard", "size"))).alias("layout"))
        .select(
            # Re-alias the keys to avoid ambiguous references when cogrouping with `sharded_histogram`.
            *[F.col(name).alias(name) for name in _ARM_KEYS],
            F.posexplode("layout.shard").alias("position", "shard"),
            F.col("layout.size").alias("sizes"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *_ARM_KEYS), 1).alias(
                "arm_seed"
            ),
        )
    )

    def resample_shard(shard: pd.DataFrame, metadata: pd.DataFrame) -> pd.DataFrame:
        shard_info = metadata.iloc[0]
        arm_size = shard_info.sizes.sum()
        # All shards of an arm compute the same first-step allocation, so their draws sum to `arm_size`.
        shard_rng = np.random.default_rng([shard_info.arm_seed, 0])
        value_rng = np.random.default_rng(
            [shard_info.arm_seed, shard_info.position + 1]
        )
        shard = shard.sort_values("value")
        values = shard["value"].to_numpy()
        probabilities = shard["rows"].to_numpy() / shard["rows"].sum()
        draws = shard_rng.multinomial(
            arm_size, shard_info.sizes / arm_size, num_resamples
        )[:, shard_info.position]
        contributions = [
            (value_rng.multinomial(n, probabilities) * values).sum() / arm_size
            for n in draws
        ]
        return metadata[["experiment_name", "variant"]].assign(parts=[contributions])

    return (
        repartition_for_compute(
            sharded_histogram.select(*_SHARD_KEYS, "value", "rows"), *_SHARD_KEYS
        )
        .groupBy(*_SHARD_KEYS)
        .cogroup(
            repartition_for_compute(shard_metadata, *_SHARD_KEYS).groupBy(*_SHARD_KEYS)
        )
        .applyInPandas(
            resample_shard,
            "experiment_name string, variant string, parts array<double>",
        )
        .select(*_ARM_KEYS, F.posexplode("parts").alias("resample", "part"))
    )
