"""Link sets within a group whose exact Jaccard similarity meets a threshold.

Each set is encoded as a binary `item` of distinct 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.linking import BLOCK_BYTES, link_blocks, link_loose
from tillhouse.llm.tasks import Columns, map_batches, map_groups
from tillhouse.llm.text import (
    to_binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
    offsets_to_run_ids,
    mark_run_starts,
    iter_text_slices,
)
from tillhouse.operators.keys import join_aggregate
from tillhouse.sources.workspace import materialize

_MAX_MATRIX_CELLS = 1 << 22
_MIN_SHARDS = 16
_OCCURRENCE_DTYPE = np.dtype([("element", "<u8"), ("id", "<i8"), ("alone", "?")])
_OCCURRENCES_SCHEMA = pa.schema({"shard": pa.int64(), "sightings": pa.binary()})
_EXCLUSIVE_COUNTS_SCHEMA = pa.schema({"id": pa.int64(), "own": pa.int64()})


def _singleton_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = mark_run_starts(sorted_values)
    return is_run_start & np.append(is_run_start[1:], True)


def _are_similar(
    threshold: Fraction, left: list[bytes], right: list[bytes]
) -> np.ndarray:
    """Test each pair's exact Jaccard similarity against `threshold` by multiplying incidence matrices."""
    items = left if left is right else left + right
    sizes = np.array([len(item) // 8 for item in items])
    elements = np.frombuffer(b"".join(items), np.uint64)
    order = np.argsort(elements)
    order = order[~_singleton_mask(elements[order])]
    rows = offsets_to_run_ids(counts_to_offsets(sizes))[order]
    columns = np.cumsum(mark_run_starts(elements[order])) - 1

    left_rows = slice(len(left))
    right_rows = slice(-len(right), None)
    intersection = np.zeros((len(left), len(right)), np.int64)
    num_columns = int(columns.max(initial=-1)) + 1
    chunk_width = _MAX_MATRIX_CELLS // len(items)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(items), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += (incidence[left_rows] @ incidence[right_rows].T).astype(
            np.int64
        )
    union = sizes[left_rows, None] + sizes[right_rows] - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _shard_occurrences(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each distinct element once per slice of sets, with the id of a set containing it, grouped by shard."""
    for sets in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["item"], BLOCK_BYTES)
    ):
        data, offsets = get_bytes_and_offsets(sets["item"])
        elements, first_idx, counts = np.unique(
            np.frombuffer(data, np.uint64), return_index=True, return_counts=True
        )
        ids = sets["id"].to_numpy()[offsets_to_run_ids(offsets // 8)[first_idx]]
        occurrences = np.rec.fromarrays(
            [elements, ids, counts == 1], dtype=_OCCURRENCE_DTYPE
        )[np.argsort(elements % shards)]
        shard_ids, shard_sizes = np.unique(elements % shards, return_counts=True)
        yield {
            "shard": shard_ids,
            "sightings": to_binary_array(occurrences, counts_to_offsets(shard_sizes)),
        }


def _count_exclusive_elements(shard: pa.RecordBatch) -> Columns:
    occurrences = np.frombuffer(
        get_bytes_and_offsets(shard["sightings"])[0], _OCCURRENCE_DTYPE
    )
    occurrences = occurrences[np.argsort(occurrences["element"])]
    ids, counts = np.unique(
        occurrences["id"][
            occurrences["alone"] & _singleton_mask(occurrences["element"])
        ],
        return_counts=True,
    )
    return {"id": ids, "own": counts}


def _prune_candidates(
    members: DataFrame, total_bytes: int, threshold: Fraction
) -> DataFrame:
    """Drop members with too many exclusive elements to meet the similarity threshold with any other set.

    The intersection is at most the number of non-exclusive elements. A matching set can be no smaller
    than the smallest set in the group or the minimum size implied by the threshold.
    """
    shard_func = partial(
        _shard_occurrences, max(_MIN_SHARDS, total_bytes // BLOCK_BYTES)
    )
    exclusive_counts = map_groups(
        map_batches(members.select("id", "item"), shard_func, _OCCURRENCES_SCHEMA),
        ["shard"],
        _count_exclusive_elements,
        _EXCLUSIVE_COUNTS_SCHEMA,
    )
    members_with_counts = members.drop("item").join(
        exclusive_counts.groupBy("id").agg(F.sum("own").alias("own")), "id", "left"
    )
    size, (numerator, denominator) = F.col("size"), threshold.as_integer_ratio()
    max_overlap = size - F.coalesce("own", F.lit(0))
    min_match_size = F.greatest("least_size", F.floor(size * numerator / denominator))
    return members_with_counts.filter(
        max_overlap * denominator >= (size + min_match_size - max_overlap) * numerator
    )


def find_similarity_edges(
    sets: DataFrame, threshold: float, centrality: str
) -> DataFrame:
    """Return edges (id, smaller root) connecting similar sets in the materialized `sets` (group, id, item).

    A large cluster of duplicates is connected through its anchors, which include the member with the
    highest `centrality`. Sets that are heavily edited or share only a passage are pruned by counting
    exclusive elements. Both steps take linear time, and only members that neither step resolves are
    compared with the rest of their group.
    """
    exact_threshold = Fraction(threshold).limit_denominator()
    are_similar = partial(_are_similar, exact_threshold)
    items = sets.select("id", "item")
    sets = sets.withColumn("size", F.expr("length(item) div 8"))
    group_stats = sets.groupBy("group").agg(
        F.count("*").alias("group_rows"),
        (8 * F.sum("size")).alias("group_bytes"),
        F.min("size").alias("least_size"),
        F.max(F.struct(centrality, "id"))["id"].alias("hub"),
    )
    members = join_aggregate(sets.select("id", "group"), group_stats, ["group"])
    edges, unresolved = link_blocks(
        members, items, are_similar, is_hub=F.col("id") == F.col("hub")
    )
    if unresolved.isEmpty():
        return edges

    unresolved_groups = materialize(
        group_stats.join(unresolved.select("group").distinct(), "group"), "unsettled"
    )
    total_bytes = unresolved_groups.agg(F.sum("group_bytes")).first()[0]
    candidates = materialize(
        _prune_candidates(
            sets.join(unresolved_groups, "group"), total_bytes, exact_threshold
        ),
        "viable",
    )
    unresolved = materialize(unresolved.join(candidates, "id", "left_semi"), "loose")
    return edges.unionByName(link_loose(unresolved, candidates, items, are_similar))
