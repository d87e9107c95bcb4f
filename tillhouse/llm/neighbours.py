"""Approximate nearest-neighbour cosine search over balanced posting lists (based on Chen et al., 2021).

Centroids are fitted on a bounded sample, and each vector is assigned to a few centroids' posting lists.
A query traverses the centroid graph and probes the lists within a distance ratio of the nearest one.
Spark groups each list with its queries in bounded tiles, where exact scores are computed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest,
    posting_lists,
    calibrate_pruning_ratio,
)
from tillhouse.llm.frames import (
    TILE_COLUMNS,
    top_n_per_key,
    most_common,
    deduplicate_by_id,
    assign_tiles_by_key,
)
from tillhouse.llm.tasks import Columns, make_array_udf, best_matches, map_groups
from tillhouse.llm.text import counts_to_offsets
from tillhouse.sources.workspace import materialize

_LIST_IDS_TYPE = pa.list_(pa.int64())
# In intermediate results, distance is the negated cosine similarity.
_SCORED_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PAIR_VALUES = 1 << 21


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a vector index.

    Centroids are fitted on at most `sample_size` vectors. There is one per `list_size` vectors, but at
    least the square root of the vector count, and at most one per eight sampled vectors. Each vector is
    assigned to up to `replicas` lists within `closure` times its nearest-centroid distance. The pruning
    ratio is calibrated on the sample to reach `recall` for the top `neighbours` results. Tasks process
    blocks of about `block_size` vectors.
    """

    sample_size: int = 32_768
    list_size: int = 128
    replicas: int = 4
    closure: float = 1.2
    recall: float = 0.98
    neighbours: int = 10
    block_size: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Materialized postings (id, embedding, lists) for all valid vectors. `graph` is None if there are none."""

    postings: DataFrame
    graph: CentroidGraph | None
    ratio: float
    settings: IndexSettings


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduped = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = deduped.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    return valid.select(F.col("vec_id").cast("long").alias("id"), "embedding")


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their L2 norms, each scaled by a power of two so squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors, norms = _to_scaled_matrix(embeddings)
    return vectors / norms[:, None]


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index every valid `embedding` by its `vec_id`.

    A row is dropped if its id or vector is null, or if its vector is zero, contains a null or non-finite
    component, or does not have the most common dimension. Rows are deduplicated by id, keeping the
    smallest vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    valid = _select_valid_vectors(vectors)
    shape = most_common(valid, F.size("embedding"))
    if shape is None:
        return VectorIndex(valid, None, 1.0, settings)
    dimension, count = shape
    valid = valid.filter(F.size("embedding") == dimension)

    sample_key = F.xxhash64("id", F.lit(settings.seed)) / 2.0**64 + 0.5
    sampled = (
        valid.filter(sample_key <= 1.25 * settings.sample_size / count)
        .orderBy(sample_key)
        .limit(settings.sample_size)
    )
    sample = _to_unit_vectors(sampled.toArrow()["embedding"].combine_chunks())
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    rng = np.random.default_rng(settings.seed)
    num_centroids = min(
        max(count / settings.list_size, math.sqrt(count)), len(sample) / 8
    )
    centroids = fit_balanced_centroids(sample, math.ceil(num_centroids), rng)
    # Keep only centroids that are nearest to some vector, so any n lists hold at least n distinct vectors.
    centroids = centroids[np.unique(find_nearest(sample, centroids, 1)[0])]
    assign_lists = partial(
        posting_lists,
        centroids=centroids,
        replicas=settings.replicas,
        closure=settings.closure,
    )
    ratio = calibrate_pruning_ratio(
        sample, assign_lists(sample), centroids, settings.neighbours, settings.recall
    )

    def get_list_ids(embeddings: pa.Array) -> pa.Array:
        list_ids = assign_lists(_to_unit_vectors(embeddings))
        return pa.ListArray.from_arrays(
            counts_to_offsets((list_ids >= 0).sum(axis=1)), list_ids[list_ids >= 0]
        )

    postings = valid.withColumn(
        "lists", make_array_udf(spark, get_list_ids, _LIST_IDS_TYPE)("embedding")
    )
    return VectorIndex(
        materialize(postings, "postings"),
        CentroidGraph.over(centroids, rng),
        ratio,
        settings,
    )


def _score_tile(k: int, tile: pa.RecordBatch) -> Columns:
    ids = tile["id"].to_numpy()
    is_query = np.asarray(tile["is_left"])
    vectors, norms = _to_scaled_matrix(tile["embedding"])
    queries = np.flatnonzero(is_query)
    postings = np.flatnonzero(~is_query)
    is_candidate = ids[queries, None] != ids[postings]
    if len(postings) > k:
        approx_scores = (
            vectors[queries]
            @ vectors[postings].T
            / np.outer(norms[queries], norms[postings])
        )
        approx_scores[~is_candidate] = -np.inf
        is_candidate &= (
            approx_scores >= np.partition(approx_scores, -k, axis=1)[:, [-k]] - 1e-9
        )
    # Matrix product rounding depends on position, so score each pair separately to make equal vectors tie exactly.
    left, right = (
        side[indices]
        for side, indices in zip((queries, postings), np.nonzero(is_candidate))
    )
    chunks = np.array_split(
        np.arange(len(left)), 1 + len(left) * vectors.shape[1] // _PAIR_VALUES
    )
    dot_products = np.concatenate(
        [(vectors[left[chunk]] * vectors[right[chunk]]).sum(axis=1) for chunk in chunks]
    )
    scores = dot_products / (norms[left] * norms[right])
    return best_matches(
        k, {"query_id": ids[left], "vec_id": ids[right], "distance": -scores}
    )


def _nearest_in_lists(
    probes: DataFrame, postings: DataFrame, k: int, block_size: int
) -> DataFrame:
    query_rows, posting_rows = (
        df.select("id", "embedding", F.explode("lists").alias("list"))
        for df in (probes, postings)
    )
    tiles = assign_tiles_by_key("list", query_rows, posting_rows, block_size)
    matches = map_groups(
        tiles,
        ["list", *TILE_COLUMNS],
        partial(_score_tile, k),
        _SCORED_SCHEMA,
        partial(best_matches, k),
    )
    ranked = top_n_per_key(matches.distinct(), "query_id", ["distance", "vec_id"], k)
    return ranked.select(
        "query_id", "rank", "vec_id", (0 - F.col("distance")).alias("score")
    )


def _build_probes(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the valid queries with the posting `lists` to probe, found by searching the centroid graph."""
    spark = queries.sparkSession
    graph_bc = spark.sparkContext.broadcast(index.graph)
    ratio = index.ratio

    def get_list_ids(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [
                graph_bc.value.search(vector, ratio, k + 1)
                for vector in _to_unit_vectors(embeddings)
            ],
            _LIST_IDS_TYPE,
        )

    valid = _select_valid_vectors(queries).filter(
        F.size("embedding") == index.graph.centroids.shape[1]
    )
    return materialize(
        valid.withColumn(
            "lists", make_array_udf(spark, get_list_ids, _LIST_IDS_TYPE)("embedding")
        ),
        "probes",
    )


def search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours: query_id, rank (1-based), vec_id and score.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by the
    smaller vec_id. A query never matches its own id, and returns fewer than `k` rows only if there are
    no more vectors. Queries are validated and deduplicated like indexed rows. The result is empty if
    there are no valid queries or no indexed rows.
    """
    if index.graph is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    return _nearest_in_lists(
        _build_probes(index, queries, k), index.postings, k, index.settings.block_size
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float | None:
    """Return recall@k for `queries`, or None if they have no true neighbours.

    Ground truth is computed by a blockwise brute-force search over all indexed vectors.
    """
    if index.graph is None:
        return None
    inputs = (_build_probes(index, queries, k), index.postings)
    block_size = index.settings.block_size
    retrieved = _nearest_in_lists(*inputs, k, block_size).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    ground_truth = _nearest_in_lists(
        *(df.withColumn("lists", F.lit([0])) for df in inputs), k, block_size
    )
    return (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("found", F.lit(0))))
        .first()[0]
    )
