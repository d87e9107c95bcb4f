"""Run NumPy and Arrow code inside Spark tasks over text columns, record batches and bounded groups."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillhouse.llm.text import mark_run_starts, iter_text_slices
from tillhouse.session import configure, get_shuffle_partitions
from tillhouse.sources import filesystem
from tillhouse.sources.workspace import generate_temp_path

Columns = Mapping[str, np.ndarray]

_OUTPUT_ROWS = 1 << 16
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package's source to the executors, unless it is already running from an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = filesystem.get_absolute_uri(
        spark, generate_temp_path(spark, "library") + ".zip"
    )
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _prepare(spark: SparkSession) -> None:
    """Distribute the package and limit the Arrow batch size, unless the session already sets a limit.

    Batches are kept small because a task holds several copies of each, all outside the executor's heap.
    """
    if configure(spark).conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def make_array_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create a UDF that passes each batch of its input columns to `func` as Arrow arrays."""
    _prepare(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns).cast(return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Create a UDF that passes a text column to `func` in slices of about 1 MB, without splitting any text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return make_array_udf(spark, apply_in_slices, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each partition's non-empty batches, matching its output columns to `schema` by name."""
    _prepare(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [columns[name] for name in schema.names], schema=schema
            )

    return df.mapInArrow(apply, from_arrow_schema(schema))


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def iter_key_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*np.flatnonzero(mark_run_starts(*key_columns)).tolist(), len(batch)]
            ):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, end - start
                )

    for _, group_runs in groupby(iter_key_runs(), key=lambda run: run[0]):
        chunks = [chunk for _, chunk in group_runs]
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)


def concat_column_batches(batches: Sequence[Columns]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def best_matches(k: int, found: Columns) -> Columns:
    """Return the `k` nearest distinct matches per `query_id` by `distance`, breaking ties by smaller `vec_id`."""
    order = np.lexsort([found["vec_id"], found["distance"], found["query_id"]])
    order = order[mark_run_starts(found["query_id"][order], found["vec_id"][order])]
    query_ids = found["query_id"][order]
    order = order[np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k]
    return {name: values[order] for name, values in found.items()}


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: pa.Schema,
    combine: Callable[[Columns], Columns] = dict,
) -> DataFrame:
    """Group by the integer `keys` and apply `func` to each group. The caller must keep group sizes bounded.

    Unlike `applyInArrow`, this transfers many small groups in one batch, and lets `combine`
    pre-aggregate the results of several groups within the task.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_size = [], 0
        for group in _iter_groups(batches, keys):
            buffer.append(func(group))
            buffer_size += 1 + len(buffer[-1][schema.names[0]])
            if buffer_size >= _OUTPUT_ROWS:
                yield combine(concat_column_batches(buffer))
                buffer, buffer_size = [], 0
        if buffer:
            yield combine(concat_column_batches(buffer))

    # The last key is a block index, so blocks are partitioned round-robin. A plain repartition by key would
    # also be unsafe: after a join on the same keys, Spark skips the shuffle but may still replan that join.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_key = F.hash(F.lit(0), *keys[:-1]) + F.pmod(
        F.col(keys[-1]).cast("long"), num_partitions
    )
    partitioned_df = df.repartitionById(
        num_partitions, F.pmod(partition_key, num_partitions).cast("int")
    )
    return map_batches(partitioned_df.sortWithinPartitions(*keys), apply, schema)
