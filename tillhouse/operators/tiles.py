"""Exact global `ntile` that avoids shuffling the table into a single partition.

A row's tile is determined by comparing its key with the first key of each tile, so only those
boundary keys are needed. The keys are range partitioned, the partition row counts locate each
boundary position, and only the partitions that contain a boundary are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently


def with_ntiles(
    df: DataFrame, orderings: Mapping[str, Sequence[Column]], num_tiles: int
) -> DataFrame:
    """Add an `ntile(num_tiles)` column for each ordering, sorted ascending with nulls first.

    Each ordering must end in a unique column. This makes the result deterministic and allows
    skewed values to be split across partitions. `df` is scanned several times.
    """

    def build_ntile_column(ordering: Sequence[Column]) -> Column:
        sort_key = F.struct(
            *[column.alias(f"part_{index}") for index, column in enumerate(ordering)]
        )
        boundaries = _find_tile_boundaries(df.select(sort_key.alias("key")), num_tiles)
        return sum(
            ((sort_key >= boundary).cast("int") for boundary in boundaries), F.lit(1)
        )

    ntile_columns = run_concurrently(
        df.sparkSession, build_ntile_column, orderings.values()
    )
    return df.withColumns(dict(zip(orderings, ntile_columns)))


def _find_tile_boundaries(keys_df: DataFrame, num_tiles: int) -> list[Column]:
    """Return the first key of each non-empty tile, excluding the first tile."""
    key_type = keys_df.schema["key"].dataType
    partitions = _collect_partition_ranges(keys_df)
    tile_size, remainder = divmod(
        sum(partition.size for partition in partitions), num_tiles
    )
    boundary_positions = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]

    offset_exprs, row_offset = [], 0
    for partition in partitions:
        if any(
            row_offset <= position < row_offset + partition.size
            for position in boundary_positions
        ):
            bounds = _key_literal(partition.low, key_type), _key_literal(
                partition.high, key_type
            )
            offset_exprs.append(
                F.when(F.col("key").between(*bounds), F.lit(row_offset).cast("long"))
            )
        row_offset += partition.size
    if not offset_exprs:
        return []

    partition_window = Window.partitionBy("offset").orderBy("key")
    boundaries_df = (
        keys_df.withColumn("offset", F.coalesce(*offset_exprs))
        .filter(F.col("offset").isNotNull())
        .withColumn(
            "position", F.col("offset") + F.row_number().over(partition_window) - 1
        )
        .filter(F.col("position").isin(boundary_positions))
    )
    return [_key_literal(row.key, key_type) for row in boundaries_df.collect()]


def _collect_partition_ranges(keys_df: DataFrame) -> list[Row]:
    """Return the key range and row count of each shuffle partition, in key order."""
    ranges_df = (
        keys_df.repartitionByRange("key")
        .groupBy(F.spark_partition_id().alias("block"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.count("*").alias("size"),
        )
    )
    return sorted(ranges_df.collect(), key=lambda row: row.block)


def _key_literal(key: Row, key_type: StructType) -> Column:
    return F.struct(*map(F.lit, key)).cast(key_type.toNullable())
