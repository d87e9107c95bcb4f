"""Group near-duplicate documents with b-bit MinHash and a multi-index Hamming join.

Two signatures that differ in fewer than `2 * chunks` symbols have, by the pigeonhole principle, a
chunk in which at most one symbol differs. Each chunk is indexed once per possible mismatch position,
so all such pairs are guaranteed to share a bucket. Signatures within that distance form candidate
clusters (families), and the edges in each cluster are verified against the full shingle sets. An
oversized bucket is merged into one cluster without comparison, which can only add candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import broadcast_if_small, deduplicate_by_id
from tillhouse.llm.linking import connected_components, link_blocks
from tillhouse.llm.set_overlap import find_similarity_edges
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.text import (
    ODD_MULTIPLIER,
    Words,
    to_binary_array,
    mix64,
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    mark_run_starts,
)
from tillhouse.sources.workspace import materialize

# Keeping 16 bits per MinHash value makes random collisions rare across tens of billions of documents.
SYMBOL_DTYPE = np.dtype("<u2")

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "fingerprint": pa.binary(), "signature": pa.binary()}
)
_COMPARED_BUCKET_ROWS = 256


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of a MinHash signature: `chunks` chunks of `width` symbols each."""

    chunks: int
    width: int

    @classmethod
    def for_similarity(
        cls, threshold: float, miss_rate: float = 1e-5, max_symbols: int = 128
    ) -> SignatureLayout:
        """Return the most selective layout whose false-negative rate at `threshold` is at most `miss_rate`."""
        for width in range(8, 1, -1):
            for chunks in range(1, max_symbols // width + 1):
                if (layout := cls(chunks, width)).miss_rate(threshold) <= miss_rate:
                    return layout
        raise ValueError(
            f"{max_symbols} symbols are too few for a similarity of {threshold}"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.width

    @property
    def max_distance(self) -> int:
        return 2 * self.chunks - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that the Hamming distance exceeds `max_distance` at this Jaccard similarity."""
        return sum(
            math.comb(self.symbols, distance)
            * (1 - similarity) ** distance
            * similarity ** (self.symbols - distance)
            for distance in range(self.max_distance + 1, self.symbols + 1)
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature for each shingle set. Empty sets get all zeros."""
        multipliers = (
            mix64(np.arange(1, self.symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, self.symbols), np.uint64)
        for symbol, multiplier in enumerate(multipliers):
            min_hashes[non_empty, symbol] = np.minimum.reduceat(
                values * multiplier, starts
            )
        return mix64(min_hashes).astype(SYMBOL_DTYPE)

    def are_close(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        left_sigs, right_sigs = (
            np.frombuffer(b"".join(side), SYMBOL_DTYPE).reshape(-1, self.symbols)
            for side in (left, right)
        )
        return (left_sigs[:, None] != right_sigs).sum(
            axis=2, dtype=np.uint16
        ) <= self.max_distance


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than `shingle_words` words still yields a single shingle.
    padded_offsets = words.offsets + np.arange(len(texts) + 1) * shingle_words
    lengths = np.diff(words.offsets)
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * ODD_MULTIPLIER
            + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct = np.flatnonzero(mark_run_starts(shingles, offsets_to_run_ids(offsets)))
    return shingles[distinct], np.searchsorted(distinct, offsets)


def _compute_sketches(
    layout: SignatureLayout, shingle_words: int, texts: pa.Array
) -> pa.Array:
    shingles, offsets = shingle_sets(texts, shingle_words)
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    signatures = to_binary_array(
        layout.sign(shingles, offsets).ravel(), np.arange(len(offsets)) * layout.symbols
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), fingerprints, signatures], type=_SKETCH_TYPE
    )


def _build_bucket_keys(
    signatures: DataFrame, layout: SignatureLayout, masked_ranges: list[tuple[int, int]]
) -> DataFrame:
    """Build one bucket key per chunk and masked range, excluding the symbols in that range."""
    boundaries = [
        [
            (chunk * layout.width + symbol) * SYMBOL_DTYPE.itemsize + 1
            for symbol in (0, *masked_range, layout.width)
        ]
        for chunk in range(layout.chunks)
        for masked_range in masked_ranges
    ]
    slices_sql = ", ".join(
        f"struct({head}, {gap - head}, {tail}, {end - tail})"
        for head, gap, tail, end in boundaries
    )
    return signatures.selectExpr(
        "id",
        "item",
        f"inline(array({slices_sql})) AS (head, head_bytes, tail, tail_bytes)",
    ).selectExpr(
        "id",
        "xxhash64(head, tail, substr(item, head, head_bytes), substr(item, tail, tail_bytes)) AS key",
    )


def cluster_signatures(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Cluster materialized signatures (id, item) that are within `layout.max_distance` of each other.

    Each matched signature gets a `family` (the minimum id in its component) and `encounters` (the total
    size of its buckets). The latter is highest for the original from which the others were derived.
    """
    # Prefilter: a chunk with one mismatch has an identical half. Most documents share none and need no more keys.
    middle = layout.width // 2
    half_keys = _build_bucket_keys(
        signatures, layout, [(0, middle), (middle, layout.width)]
    )
    shared_keys = half_keys.groupBy("key").count().filter("count > 1").select("key")
    candidates = half_keys.join(shared_keys, "key", "left_semi").select("id").distinct()
    candidates = materialize(signatures.join(candidates, "id", "left_semi"), "suspects")

    keys = _build_bucket_keys(
        candidates, layout, [(symbol, symbol + 1) for symbol in range(layout.width)]
    )
    # Near-duplicates share dozens of keys. Hash each bucket's members so identical buckets are compared only once.
    buckets = keys.groupBy("key").agg(
        F.bit_xor(F.xxhash64("id")).alias("group"),
        F.count("*").alias("group_rows"),
        F.min("id").alias("first"),
    )
    members = materialize(
        keys.join(buckets.filter("group_rows > 1"), "key").drop("key").distinct(),
        "buckets",
    )
    row_count = F.col("group_rows")
    small_buckets = members.filter(row_count <= _COMPARED_BUCKET_ROWS)
    small_buckets = small_buckets.withColumn(
        "group_bytes", row_count * layout.symbols * SYMBOL_DTYPE.itemsize
    )
    matched_edges, _ = link_blocks(
        small_buckets, candidates, layout.are_close, _COMPARED_BUCKET_ROWS
    )
    large_bucket_edges = members.filter(
        (row_count > _COMPARED_BUCKET_ROWS) & (F.col("id") != F.col("first"))
    ).select("id", "first")
    roots = connected_components(matched_edges.union(large_bucket_edges))
    component_members = roots.select(
        F.explode(F.array("id", "root")).alias("id"), "root"
    )
    grouped = component_members.unionByName(members, allowMissingColumns=True).groupBy(
        "id"
    )
    return grouped.agg(
        F.min("root").alias("family"), F.sum("group_rows").alias("encounters")
    ).dropna()


def _verify_candidate_links(
    docs: DataFrame, clusters: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return edges connecting cluster members whose full shingle sets meet the similarity threshold."""
    members = materialize(clusters.withColumnRenamed("family", "group"), "families")
    shingle_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: to_binary_array(*shingle_sets(texts, shingle_words)),
        pa.binary(),
    )
    texts = docs.withColumnRenamed("doc_id", "id").join(
        broadcast_if_small(members), "id"
    )
    sets = materialize(
        texts.select(*members.columns, shingle_udf("text").alias("item")), "sets"
    )
    return find_similarity_edges(sets, threshold, centrality="encounters")


def _compute_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    layout = SignatureLayout.for_similarity(threshold)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_sketches, layout, shingle_words),
        _SKETCH_TYPE,
    )
    sketches = materialize(
        docs.select("doc_id", sketch_udf("text").alias("own")).select(
            "doc_id", "own.*"
        ),
        "sketches",
    )

    # Deduplicate identical shingle sets before the join, keeping the smallest doc_id.
    deduped = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    deduped = materialize(
        deduped.agg(F.min("doc_id").alias("id"), F.first("signature").alias("item")),
        "firsts",
    )
    clusters = cluster_signatures(deduped.select("id", "item"), layout)
    roots = connected_components(
        _verify_candidate_links(docs, clusters, threshold, shingle_words)
    )

    component = F.coalesce("root", "id", "doc_id")
    return sketches.join(
        deduped.join(roots, "id", "left"), "fingerprint", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's minimum id) and kept for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least `threshold`. There are no false positives. The
    false-negative rate is at most 1 in 100,000 at the threshold, and far lower for more similar pairs.

    A text with too few words forms a single shingle. Null texts and texts with no words never match.
    Rows with a null doc_id are dropped, and the rest are deduplicated by doc_id, keeping the smallest
    text. Other columns are ignored. Empty input produces empty output.
    """
    return _compute_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"),
        threshold,
        shingle_words,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return one row, with all its columns, for each document that `near_duplicate_groups` keeps."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = materialize(
        _compute_duplicate_groups(docs, threshold, shingle_words)
        .filter("NOT kept")
        .select("doc_id"),
        "copies",
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
