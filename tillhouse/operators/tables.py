"""A container for the source tables and their key skew metadata.

There are two strategies for deduplicating, aggregating and joining by a key. Pre-aggregating before
every step tolerates skew, but shuffles a table up to four times. Repartitioning by the key once and
reusing that partitioning takes about half the work, but would send a hot key to a single task. The
first strategy is therefore the default, and the second is used only for keys measured as unskewed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import deduplicate_rows, union_all
from tillhouse.operators.keys import join_aggregate
from tillhouse.session import get_shuffle_partitions

# A (table name, column name) pair.
TableKey = tuple[str, str]

_BUCKETS = 256

# A key value is hot if its row count exceeds both `_SKEW_ROW_THRESHOLD` and the average rows per
# task, assuming at least `_MIN_TASKS` tasks.
_MIN_TASKS = 32
_SKEW_ROW_THRESHOLD = 500


@dataclass(frozen=True)
class ShopTables:
    """DataFrames by table name. Tables in `with_repeats` have exact duplicates removed on access.

    `bucket_keys` are unskewed keys that a table is already bucketed by, so no shuffle is needed.
    """

    frames: Mapping[str, DataFrame]
    with_repeats: frozenset[str] = frozenset()
    even_keys: frozenset[TableKey] = frozenset()
    bucket_keys: frozenset[TableKey] = frozenset()

    @classmethod
    def deduplicated(cls, raw_tables: Mapping[str, DataFrame]) -> ShopTables:
        return cls(raw_tables, with_repeats=frozenset(raw_tables))

    def __getitem__(self, table: str) -> DataFrame:
        return self._distinct(table, self.frames[table])

    def _distinct(self, table: str, df: DataFrame) -> DataFrame:
        return deduplicate_rows(df) if table in self.with_repeats else df

    def is_even(self, table: str, key: str) -> bool:
        return (table, key) in self.even_keys

    def raw_by(self, table: str, key: str) -> DataFrame:
        """Return a table without deduplicating it, partitioned by `key` if known to be unskewed."""
        df = self.frames[table]
        return (
            df.repartition(key)
            if (table, key) in self.even_keys - self.bucket_keys
            else df
        )

    def by(self, table: str, key: str) -> DataFrame:
        """Return the same rows as `self[table]`, prepared for grouping and joining by `key`."""
        return self._distinct(table, self.raw_by(table, key))

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        how: str,
        *,
        rows_from: Iterable[str],
    ) -> DataFrame:
        """Use a plain join if `key` is unskewed in all many-side tables (`rows_from`), else a skew-safe join."""
        if all(self.is_even(table, key) for table in rows_from):
            return left.join(right, key, how)
        return join_aggregate(left, right, [key], how)

    def replacing(self, **frames: DataFrame) -> ShopTables:
        """Return a copy with tables added or replaced. Replacements must not increase key skew."""
        return replace(self, frames={**self.frames, **frames})

    def join_keys(self, tables: Iterable[str] | None = None) -> list[TableKey]:
        """Return the keys that join the given tables (all by default) to orders and customers."""
        columns = (
            ("order_id", "customer_id") if "customers" in self.frames else ("order_id",)
        )
        return [
            (table, column)
            for table in (self.frames if tables is None else tables)
            for column in columns
            if column in self.frames[table].columns
        ]

    def measured(self, keys: Iterable[TableKey] | None = None) -> ShopTables:
        """Return a copy with skew measured for `keys` (default: `join_keys`) in one scan of those columns.

        Rows are counted into a fixed number of hash buckets within each task, so the shuffle is
        minimal. A hot value, including null, shows up as a bucket with a count well above average.
        """
        keys = self.join_keys() if keys is None else list(keys)

        def assign_buckets(table: str) -> DataFrame:
            bucket_structs = [
                F.struct(
                    F.lit(index).alias("key"),
                    F.pmod(F.hash(column), _BUCKETS).alias("bucket"),
                )
                for index, (key_table, column) in enumerate(keys)
                if key_table == table
            ]
            return self.frames[table].select(F.inline(F.array(*bucket_structs)))

        buckets_df = union_all(map(assign_buckets, dict(keys)))
        bucket_sizes = defaultdict(list)
        for index, _, row_count in (
            buckets_df.groupBy("key", "bucket").count().collect()
        ):
            bucket_sizes[keys[index]].append(row_count)
        num_tasks = max(get_shuffle_partitions(buckets_df.sparkSession), _MIN_TASKS)
        skewed_keys = {
            key
            for key, counts in bucket_sizes.items()
            if max(counts) - sum(counts) / _BUCKETS
            > max(sum(counts) / num_tasks, _SKEW_ROW_THRESHOLD)
        }
        return replace(self, even_keys=self.even_keys.union(keys) - skewed_keys)
