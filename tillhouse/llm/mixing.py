"""Mix possibly overlapping sources according to target weights.

Documents are aggregated by membership pattern, the set of sources they belong to. A minimum-cost
flow determines how many words each pattern contributes to each source. Each pattern's documents
are then arranged in a seeded order and repeated in whole epochs, and its sources are allocated
consecutive ranges of that sequence.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.llm.frames import broadcast_if_small, deduplicate_by_id
from tillhouse.llm.quotas import Source, compute_capped_targets, route_quotas
from tillhouse.llm.tasks import Columns, map_groups, make_text_udf
from tillhouse.llm.text import Words
from tillhouse.sources.workspace import materialize

# Weights by source, or a function that computes them from the sources (code-point order, null last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_PATTERNS = 200_000
_DOCS_PER_CELL = 128
_MAX_CELLS = 1 << 16

_SELECTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "number": pa.int64(),
        "size": pa.int64(),
        "taken_for": pa.list_(pa.string()),
    }
)
_PATTERN_SCHEMA = pa.schema(
    {"pattern": pa.string(), "number": pa.int64(), "cells": pa.int64()}
)
_SOURCE_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)


class MixPlan(NamedTuple):
    """Per-document and per-source allocations for a data mix.

    `documents` has doc_id, sources, size, copies, taken (in words) and taken_for (each copy's source).
    `sources` has source, source_size, target and routed, which falls short of the target only where
    overlapping sources compete for the same words.
    """

    documents: DataFrame
    sources: DataFrame


def word_count(spark: SparkSession, text: Column | str) -> Column:
    """Count the words in `text`, splitting on ASCII whitespace. Null counts as 0."""
    return make_text_udf(
        spark, lambda texts: pa.array(np.diff(Words.of(texts).offsets)), pa.int64()
    )(text)


def _approximate_subset_sum(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Greedily select sizes that fit, then apply the single swap that brings the sum closest to `budget`."""
    selected = np.zeros(len(sizes) + 1, bool)
    for index, size in enumerate(sizes.tolist()):
        if size <= budget:
            selected[index], budget = True, budget - size
    # A zero-size sentinel on both sides lets a swap add a document without removing one.
    sizes = np.append(sizes, 0)
    included = np.append(len(sizes) - 1, np.flatnonzero(selected))
    excluded = np.flatnonzero(~selected)
    excluded = excluded[np.argsort(sizes[excluded], kind="stable")]
    midpoints = (sizes[excluded][1:] + sizes[excluded][:-1]) / 2
    replacements = excluded[np.searchsorted(midpoints, sizes[included] + budget)]
    best = np.abs(sizes[included] + budget - sizes[replacements]).argmin()
    selected[included[best]], selected[replacements[best]] = False, True
    return selected[:-1]


def _allocate_cell_documents(
    cell: pa.RecordBatch, pattern_size: int, flows: Mapping[Source, int]
) -> Columns:
    """For each epoch, allocate a cell's documents to the sources whose word ranges overlap the cell."""
    cell = cell.sort_by("draw")
    sizes = cell["size"].to_numpy()
    allocations = np.fromiter(([] for _ in sizes), object, len(sizes))
    range_ends = dict(zip(flows, np.cumsum(list(flows.values())).tolist()))
    for offset in range(
        cell["before"][0].as_py(), sum(flows.values()), max(pattern_size, 1)
    ):
        available = np.flatnonzero(sizes)
        for source, end in range_ends.items():
            if end > offset and len(available):
                all_fit = end - offset >= sizes[available].sum()
                selected = (
                    np.ones(len(available), bool)
                    if all_fit
                    else _approximate_subset_sum(sizes[available], end - offset)
                )
                for sources in allocations[available[selected]]:
                    sources.append(source)
                offset = offset + sizes[available[selected]].sum()
                available = available[~selected]
    return {
        **{name: cell[name].to_numpy() for name in ("doc_id", "number", "size")},
        "taken_for": allocations,
    }


def _collect_pattern_totals(doc_sizes: DataFrame) -> list:
    totals = doc_sizes.groupBy("pattern").agg(
        F.count("*").alias("docs"), F.sum("size").alias("words")
    )
    rows = totals.limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise DataError(
            f"There are over {MAX_PATTERNS} combinations of sources; group the sources first"
        )
    return sorted(rows)


def _select_documents(
    doc_sizes: DataFrame, patterns: DataFrame, routes: list, seed: int
) -> DataFrame:
    """Select each pattern's documents in seeded hash buckets (cells), so only cell totals need a running sum."""
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    bucketed = doc_sizes.join(F.broadcast(patterns), "pattern").select(
        "doc_id",
        "size",
        "number",
        doc_hash.alias("draw"),
        F.pmod(doc_hash, "cells").alias("cell"),
    )
    cells = bucketed.groupBy("number", "cell").agg(F.sum("size").alias("words"))
    cell_offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("cell")
    ) - F.col("words")
    with_offsets = bucketed.join(
        cells.select("number", "cell", cell_offset.alias("before")), ["number", "cell"]
    )
    routes_bc = doc_sizes.sparkSession.sparkContext.broadcast(routes)
    allocations = map_groups(
        with_offsets,
        ["number", "cell"],
        lambda cell: _allocate_cell_documents(
            cell, *routes_bc.value[cell["number"][0].as_py()]
        ),
        _SELECTION_SCHEMA,
    )
    return allocations.join(F.broadcast(patterns), "number").select(
        "doc_id",
        F.from_json("pattern", "array<string>").alias("sources"),
        "size",
        F.size("taken_for").alias("copies"),
        (F.size("taken_for") * F.col("size")).alias("taken"),
        "taken_for",
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan how many copies of each document go into a mix of `share` times the corpus word count.

    `sources` is an array column of each document's sources, defaulting to its single `source`.
    Documents are sampled whole, at most `max_repeats` times, and each copy counts towards one source.
    A source deviates from its routed word count by at most one document per pattern, and usually by a
    few words. The result depends on `seed`, but not on row order or partitioning.

    Null is treated as a regular source. Documents with no words, sources or weight are not sampled.
    Rows with a null doc_id are dropped, and the rest are deduplicated by doc_id, keeping the smallest
    text. Other columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    doc_sources = F.coalesce(
        F.array("source") if sources is None else sources, F.array()
    ).cast("array<string>")
    doc_sizes = deduplicate_by_id(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long"),
        F.to_json(F.array_sort(F.array_distinct(doc_sources))).alias("pattern"),
        word_count(spark, "text").alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")

    totals = _collect_pattern_totals(doc_sizes)
    pattern_sizes = {tuple(json.loads(row.pattern)): row.words for row in totals}
    source_sizes, routed = Counter(), Counter()
    for pattern, words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, words))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    targets = compute_capped_targets(
        source_sizes, weights, share * sum(pattern_sizes.values()), max_repeats
    )
    flows = route_quotas(
        pattern_sizes,
        {source: round(words) for source, words in targets.items()},
        max_repeats,
    )
    for flow in flows.values():
        routed.update(flow)

    pattern_rows = [
        {
            "pattern": row.pattern,
            "number": pattern_id,
            "cells": min(math.ceil(row.docs / _DOCS_PER_CELL), _MAX_CELLS),
        }
        for pattern_id, row in enumerate(totals)
    ]
    source_rows = [
        {
            "source": source,
            "source_size": words,
            "target": float(targets[source]),
            "routed": routed[source],
        }
        for source, words in source_sizes.items()
    ]
    routes = [(words, flows[pattern]) for pattern, words in pattern_sizes.items()]
    return MixPlan(
        _select_documents(
            doc_sizes,
            spark.createDataFrame(pa.Table.from_pylist(pattern_rows, _PATTERN_SCHEMA)),
            routes,
            seed,
        ),
        spark.createDataFrame(pa.Table.from_pylist(source_rows, _SOURCE_SCHEMA)),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row that `plan` was built from, unchanged, once per planned copy."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    copy_counts = materialize(
        plan.documents.filter("copies > 0").select("doc_id", "copies"), "taken"
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(copy_counts), "doc_id"
    )
    return joined.select(F.inline(F.array_repeat("row", "copies")))
