"""Joins and aggregations by key that stay balanced under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to an aggregate that was grouped by the join keys.

    Spark would run such a join inside the aggregate's own stage, where adaptive execution cannot
    split a hot key of `df`. Adding the keys' hash as a join key forces a separate shuffle of the
    (small) aggregate, so the hot key can be split across as many tasks as its size requires.
    """
    key_hash = {"_key_hash": F.xxhash64(*keys)}
    joined = df.withColumns(key_hash).join(
        aggregate_df.withColumns(key_hash), [*keys, *key_hash], how
    )
    return joined.drop(*key_hash)


def with_membership_flag(
    df: DataFrame, flag_column: str, value: Column, lookup_df: DataFrame
) -> DataFrame:
    """Flag whether `value` is in `lookup_df`, a single column of distinct values. Matching is null-safe."""
    flagged_lookup = lookup_df.toDF("_listed").withColumn(flag_column, F.lit(True))
    joined = df.join(flagged_lookup, value.eqNullSafe(F.col("_listed")), "left")
    return joined.drop("_listed").fillna({flag_column: False})


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by `order_by` for each key, with nulls sorting first.

    The other columns break remaining ties. Using an aggregate rather than a window allows map-side
    partial aggregation, so a hot key shuffles only one row per task.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*df.columns)


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, preserving its data type."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sums)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before work that is compute-intensive relative to its input size.

    Adaptive execution sizes tasks by bytes, and would leave most of the cluster idle.
    """
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)
