"""DataFrame transformations shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import configure
from tillhouse.sources.workspace import materialize

# Up to about 50 MB for a table with an id and a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

TILE_COLUMNS = ("left_block", "right_block")


def deduplicate_by_id(
    rows: DataFrame, id_column: str, content_column: str
) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row with the smallest `content_column` (nulls first).

    Duplicates are rare, so uniqueness is first checked on the id column alone to avoid shuffling the content.
    """
    configure(rows.sparkSession)
    rows = rows.filter(F.col(id_column).isNotNull())
    if rows.groupBy(id_column).count().filter(F.col("count") > 1).isEmpty():
        return rows
    first_row = F.min_by(
        F.struct("*"), F.struct(content_column, F.md5(F.to_json(F.struct("*"))))
    )
    return rows.groupBy(id_column).agg(first_row.alias("row")).select("row.*")


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width columns if it is within the row limit."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def most_common(rows: DataFrame, column: Column) -> tuple | None:
    """Return the most frequent value (the smallest on ties) and its count, or None for empty input."""
    return (
        rows.groupBy(column.alias("value"))
        .count()
        .orderBy(F.desc("count"), "value")
        .first()
    )


def top_n_per_key(
    rows: DataFrame, key: str, order: list[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key with their `rank`. Spark limits hot keys before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def assign_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    n_left_blocks: Column,
    n_right_blocks: Column,
) -> DataFrame:
    """Hash both sides into blocks by `id` and replicate them so each left/right block pair occurs once.

    Each tile, keyed by `TILE_COLUMNS`, holds one block from each side, distinguished by `is_left`.
    A task can compare the two blocks without materializing their cross join.
    """

    def hash_and_replicate(
        rows: DataFrame,
        block_column: str,
        n_blocks: Column,
        other_column: str,
        n_other_blocks: Column,
    ) -> DataFrame:
        hashed_df = rows.withColumn(
            block_column, F.pmod(F.xxhash64("id", F.lit(block_column)), n_blocks)
        )
        return hashed_df.withColumn(
            other_column,
            F.explode(F.sequence(F.lit(0).cast("long"), n_other_blocks - 1)),
        )

    left_tiles_df = hash_and_replicate(
        left_df, "left_block", n_left_blocks, "right_block", n_right_blocks
    )
    right_tiles_df = hash_and_replicate(
        right_df, "right_block", n_right_blocks, "left_block", n_left_blocks
    )
    return left_tiles_df.withColumn("is_left", F.lit(True)).unionByName(
        right_tiles_df.withColumn("is_left", F.lit(False))
    )


def assign_tiles_by_key(
    key: str, left_df: DataFrame, right_df: DataFrame, block_size: int
) -> DataFrame:
    """Apply `assign_tiles` within each `key` present on both sides, using blocks of about `block_size` rows."""
    left_counts_df, right_counts_df = (
        df.groupBy(key).agg(F.ceil(F.count("*") / block_size))
        for df in (left_df, right_df)
    )
    block_counts_df = broadcast_if_small(
        materialize(
            left_counts_df.toDF(key, "lefts").join(
                right_counts_df.toDF(key, "rights"), key
            ),
            "splits",
        )
    )
    tiles_df = assign_tiles(
        left_df.join(block_counts_df, key),
        right_df.join(block_counts_df, key),
        F.col("lefts"),
        F.col("rights"),
    )
    return tiles_df.drop("lefts", "rights")
