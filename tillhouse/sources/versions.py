"""Versioned Parquet tables, stored as numbered directories.

A version is committed once Spark writes its `_SUCCESS` marker, so readers never see partial writes.
A replayed micro-batch overwrites its own directory. Old versions are never deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import filesystem


@dataclass(frozen=True)
class VersionedTable:
    """A table in which each version is a self-contained snapshot."""

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        return filesystem.join(self.path, f"{version:010d}")

    def _is_committed(self, version: int) -> bool:
        return filesystem.exists(
            self.spark, filesystem.join(self.folder(version), "_SUCCESS")
        )

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order. Writes are sequential, so only the last can be partial."""
        names = filesystem.list_child_names(self.spark, self.path)
        candidates = sorted(int(name) for name in names if name.isdigit())
        candidates = [
            version for version in candidates if before is None or version < before
        ]
        return (
            candidates
            if not candidates or self._is_committed(candidates[-1])
            else candidates[:-1]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest one earlier than `before`."""
        versions = self.versions(before)
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return self.spark.read.parquet(self.folder(versions[-1]))

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit `df` as `version` (the next version by default) and read it back."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.folder(version), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.folder(version))


class MicroBatchTable:
    """A streaming sink table to which each micro-batch (numbered from 0) writes only its own rows.

    Without `merge`, the table is append-only. With it, the table is keyed: `merge` must return one
    row per key (such as the latest record or a sum) and preserve the schema. It is applied on read,
    and the table is compacted every `compact_every` batches so reads stay fast as batches accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 20,
    ):
        self._spark = spark
        self._batches = VersionedTable(spark, filesystem.join(path, "batches"))
        self._compacted = VersionedTable(spark, filesystem.join(path, "compacted"))
        self._merge = merge
        self._compact_every = compact_every

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        last_compacted_id = max(self._compacted.versions(before), default=-1)
        end_batch_id = (
            max(self._batches.versions(), default=-1) + 1 if before is None else before
        )
        paths = [
            self._batches.folder(batch_id)
            for batch_id in range(last_compacted_id + 1, end_batch_id)
        ]
        if last_compacted_id >= 0:
            paths.append(self._compacted.folder(last_compacted_id))
        if not paths:
            raise FileNotFoundError(
                f"Nothing has been committed to {self._batches.path}"
            )
        df = self._spark.read.parquet(*paths)
        return self._merge(df) if self._merge else df

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch, compact the table if due, and return the stored batch."""
        stored_df = self._batches.write(df, batch_id)
        if self._merge and (batch_id + 1) % self._compact_every == 0:
            self._compacted.write(self.read(before=batch_id + 1), batch_id)
        return stored_df
