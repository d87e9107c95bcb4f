"""Exact k-NN search over binary codes using incremental multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, each with its own hash table. A code that differs from a query by
more than r bits in every segment has a Hamming distance of at least m * (r + 1). The tables are
searched at radius 0, 1, 2 and so on, and a query completes once its kth verified distance is below
that bound.

Each table is partitioned into cells by a few of its segment's bits. A query is routed only to cells
within the radius, where it uses the remaining radius to flip the segment's other bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    TILE_COLUMNS,
    top_n_per_key,
    most_common,
    deduplicate_by_id,
    assign_tiles_by_key,
)
from tillhouse.llm.tasks import (
    Columns,
    best_matches,
    concat_column_batches,
    map_batches,
    map_groups,
)
from tillhouse.llm.text import (
    get_bytes_and_offsets,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from tillhouse.operators.columns import union_all
from tillhouse.sources.workspace import materialize

_PROBE_SCHEMA = pa.schema(
    {
        "code": pa.binary(),
        **dict.fromkeys(("id", "cell", "rest", "errors", "limit"), pa.int64()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.int32()}
)
_MATCHES_TYPE = "array<struct<distance: int, vec_id: bigint>>"
_BATCH_SIZE = 1 << 19
_MIN_CELL_BITS = 3


def sign_code(embedding: Column | str) -> Column:
    """Quantize an embedding to one bit per component, set if positive. Null if any component is null or NaN."""
    values = F.col(embedding) if isinstance(embedding, str) else embedding

    def encode_hex_byte(offset: Column) -> Column:
        byte_value = sum(
            F.when(F.get(values, offset + bit) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return F.lpad(F.hex(byte_value), 2, "0")

    hex_digits = F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.size(values) - 1, F.lit(8)), encode_hex_byte
        ),
        "",
    )
    is_valid = F.forall(values, lambda value: value.isNotNull() & ~F.isnan(value))
    return F.when(is_valid & (F.size(values) > 0), F.unhex(hex_digits))


@cache
def _bit_flip_masks(bits: int, radius: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == radius)


def _to_code_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(get_bytes_and_offsets(rows["code"])[0], np.uint8).reshape(
        len(rows), -1
    )


@dataclass(frozen=True)
class SegmentLayout:
    """Splits codes into `count` segments, each with `cell_bits` partition bits and up to `rest_bits` other bits."""

    count: int
    cell_bits: int
    rest_bits: int

    @classmethod
    def for_table(cls, bits: int, rows: int, cell_rows: int) -> SegmentLayout:
        """Choose a layout with about one row per segment value and up to about `cell_rows` rows per cell."""
        n_segments = math.ceil(bits / max(rows.bit_length(), 2))
        cell_bits = min(
            max((rows // cell_rows).bit_length(), _MIN_CELL_BITS), bits // n_segments
        )
        return cls(n_segments, cell_bits, math.ceil(bits / n_segments) - cell_bits)

    def probes(
        self, radius: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Replicate each code to every cell within `radius`, storing the remaining radius in `errors`."""
        masks = np.concatenate(
            [_bit_flip_masks(self.cell_bits, n_flips) for n_flips in range(radius + 1)]
        )
        masks = masks[np.bitwise_count(masks) + self.rest_bits >= radius]
        step = max(1, _BATCH_SIZE // len(masks))
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            row_indices, row_masks = np.repeat(
                np.arange(len(chunk)), len(masks)
            ), np.tile(masks, len(chunk))
            passthrough_columns = {
                name: chunk[name].take(row_indices) for name in ("id", "code", "limit")
            }
            for segment_index, bits in enumerate(
                np.array_split(
                    np.unpackbits(_to_code_matrix(chunk), axis=1), self.count, axis=1
                )
            ):
                rest, cell = np.divmod(
                    (bits @ (1 << np.arange(bits.shape[1])))[row_indices],
                    1 << self.cell_bits,
                )
                key_columns = {
                    "cell": segment_index << self.cell_bits | cell ^ row_masks,
                    "rest": rest,
                }
                yield {
                    **passthrough_columns,
                    **key_columns,
                    "errors": radius - np.bitwise_count(row_masks),
                }

    def _candidates(
        self, tile: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, code) row indices whose `rest` differs by exactly the query's `errors`."""
        is_query, rest, errors = (
            np.asarray(tile[name]) for name in ("is_left", "rest", "errors")
        )
        code_rows = np.flatnonzero(~is_query)[np.argsort(rest[~is_query])]
        bucket_sizes = np.bincount(rest[code_rows], minlength=1 << self.rest_bits)
        bucket_offsets = counts_to_offsets(bucket_sizes)
        for n_errors in np.unique(errors[is_query]).tolist():
            masks = _bit_flip_masks(self.rest_bits, n_errors)
            query_rows = np.flatnonzero(is_query & (errors == n_errors))
            for query_batch in np.array_split(
                query_rows, 1 + len(query_rows) * len(masks) // _BATCH_SIZE
            ):
                keys = (rest[query_batch, None] ^ masks).ravel()
                hits = np.flatnonzero(bucket_sizes[keys])
                for hit_batch in np.split(
                    hits,
                    np.flatnonzero(
                        mark_run_starts(
                            np.cumsum(bucket_sizes[keys[hits]]) // _BATCH_SIZE
                        )
                    )[1:],
                ):
                    hit_keys = keys[hit_batch]
                    yield np.repeat(
                        query_batch[hit_batch // len(masks)], bucket_sizes[hit_keys]
                    ), code_rows[
                        concat_ranges(bucket_offsets[hit_keys], bucket_sizes[hit_keys])
                    ]

    def search(self, k: int, tile: pa.RecordBatch) -> Columns:
        """Return each query's top `k` candidates in one tile, ranked by Hamming distance over the full codes."""
        ids = tile["id"].to_numpy()
        limits = tile["limit"].to_numpy()
        codes = _to_code_matrix(tile)
        top_matches = dict.fromkeys(_RESULT_SCHEMA.names, ids[:0])
        for query_rows, code_rows in self._candidates(tile):
            byte_distances = np.bitwise_count(
                codes.take(query_rows, axis=0) ^ codes.take(code_rows, axis=0)
            )
            distances = byte_distances.sum(axis=1, dtype=np.int64)
            in_range = distances <= limits[query_rows]
            new_matches = {
                "query_id": ids[query_rows[in_range]],
                "vec_id": ids[code_rows[in_range]],
                "distance": distances[in_range],
            }
            top_matches = best_matches(
                k, concat_column_batches([top_matches, new_matches])
            )
        return top_matches


def _select_valid_codes(codes_df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_id(
        codes_df.select("vec_id", "code"), "vec_id", "code"
    )
    return deduplicated_df.filter(F.length("code") > 0).select(
        F.col("vec_id").cast("long").alias("id"), "code"
    )


def _merge_top_k(active_df: DataFrame, new_matches_df: DataFrame, k: int) -> DataFrame:
    """Merge new matches into each active query's `matches`, keeping the top `k`."""
    matches_df = (
        active_df.select(F.col("id").alias("query_id"), F.inline("matches"))
        .unionByName(new_matches_df)
        .distinct()
    )
    sorted_matches = F.sort_array(F.collect_list(F.struct("distance", "vec_id"))).alias(
        "matches"
    )
    top_k_df = (
        top_n_per_key(matches_df, "query_id", ["distance", "vec_id"], k)
        .groupBy("query_id")
        .agg(sorted_matches)
    )
    return active_df.drop("matches").join(
        top_k_df.withColumnRenamed("query_id", "id"), "id", "left"
    )


def _search_by_radius(
    indexed_df: DataFrame, queries_df: DataFrame, bits: int, k: int, block_size: int
) -> Iterator[DataFrame]:
    """At each radius, yield the queries (id, code) whose `matches` are guaranteed to be their `k` nearest."""
    layout = SegmentLayout.for_table(bits, indexed_df.count(), block_size)
    tables_df = map_batches(
        indexed_df.withColumn("limit", F.lit(0)),
        partial(layout.probes, 0),
        _PROBE_SCHEMA,
    )
    tables_df = materialize(tables_df, "segments")
    active_df = queries_df.withColumn("matches", F.array().cast(_MATCHES_TYPE))
    kth_distance = F.coalesce(F.get("matches", k - 1)["distance"], F.lit(bits))
    for radius in range(bits // layout.count + 1):
        bounded_df = active_df.select("id", "code", kth_distance.alias("limit"))
        tiles_df = assign_tiles_by_key(
            "cell",
            map_batches(bounded_df, partial(layout.probes, radius), _PROBE_SCHEMA),
            tables_df,
            block_size,
        )
        new_matches_df = map_groups(
            tiles_df,
            ["cell", *TILE_COLUMNS],
            partial(layout.search, k),
            _RESULT_SCHEMA,
            partial(best_matches, k),
        )
        state_df = materialize(_merge_top_k(active_df, new_matches_df, k), "matches")
        is_complete = kth_distance < layout.count * (radius + 1)
        yield state_df.filter(is_complete)
        active_df = state_df.filter(~is_complete)
        if active_df.isEmpty():
            return


def nearest_codes(
    codes_df: DataFrame, queries_df: DataFrame, k: int, block_size: int = 1 << 14
) -> DataFrame:
    """Return each query's exact `k` nearest codes as query_id, rank (1-based), vec_id and distance.

    Both inputs need `vec_id` and a binary `code`. A task processes about `block_size` rows from each
    side at a time; larger cells are split. To handle skew, identical queries are searched once and
    duplicate codes keep only the ids that can reach the top `k`, so a code shared by a third of the
    rows costs no more than any other.

    Ties are broken by the smaller vec_id, and a query never matches its own id. Duplicate ids keep
    the smallest code. Rows are dropped if their id is null, or their code is null, empty or not of
    the most common length. Other columns are ignored. Returns no rows if either input is empty.
    """
    # Keep k + 1, since a query's own row may be among the nearest.
    indexed_df = materialize(
        top_n_per_key(_select_valid_codes(codes_df), "code", ["id"], k + 1).drop(
            "rank"
        ),
        "codes",
    )
    code_length, _ = most_common(indexed_df, F.length("code")) or (1, 0)
    has_valid_length = F.length("code") == code_length
    queries_df = materialize(
        _select_valid_codes(queries_df).filter(has_valid_length), "queries"
    )
    distinct_queries_df = materialize(
        queries_df.groupBy("code").agg(F.min("id").alias("id")), "askers"
    )
    matches_df = union_all(
        _search_by_radius(
            indexed_df.filter(has_valid_length),
            distinct_queries_df,
            8 * code_length,
            k + 1,
            block_size,
        )
    )

    non_self_matches = F.slice(
        F.filter("matches", lambda match: match.vec_id != F.col("id")), 1, k
    )
    ranked_df = queries_df.join(matches_df.drop("id"), "code").select(
        "id", F.posexplode(non_self_matches).alias("place", "match")
    )
    return ranked_df.selectExpr(
        "id AS query_id", "place + 1 AS rank", "match.vec_id", "match.distance"
    )
