import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_records
from tests.llm.corpus import table, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.centroids import CentroidGraph, fit_balanced_centroids, find_nearest
from tillhouse.llm.hamming_search import SegmentLayout, nearest_codes, sign_code
from tillhouse.llm.neighbours import IndexSettings, build_index, measure_recall, search

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
CODES_SCHEMA = "vec_id long, code binary"


def group_by_query(results_df, metric: str) -> dict[int, list[tuple]]:
    neighbours = defaultdict(list)
    for row in sorted(collect_records(results_df), key=lambda row: row["rank"]):
        neighbours[row["query_id"]].append((row[metric], row["vec_id"]))
        assert row["rank"] == len(neighbours[row["query_id"]])
    return neighbours


def cosine(left: list[float], right: list[float]) -> float:
    return (
        math.fsum(a * b for a, b in zip(left, right))
        / math.hypot(*left)
        / math.hypot(*right)
    )


def recall(
    results_df, vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    neighbours = group_by_query(results_df, "score")
    recall_sum = 0
    assert sorted(neighbours) == sorted(query_ids)
    for query_id, ranked in neighbours.items():
        scores = {
            vec_id: cosine(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert len(ranked) == min(k, len(scores)) and ranked == sorted(
            ranked, key=lambda pair: (-pair[0], pair[1])
        )
        assert all(
            score == pytest.approx(scores[vec_id], abs=1e-12)
            for score, vec_id in ranked
        )
        exact_top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        recall_sum += len(
            {vec_id for _, vec_id in ranked}.intersection(exact_top_k)
        ) / len(exact_top_k)
    return recall_sum / len(query_ids)


def hamming_brute_force(
    codes: dict[int, bytes], query_ids: list[int], k: int
) -> dict[int, list[tuple]]:
    def iter_distances(query_id: int):
        for vec_id, code in codes.items():
            if vec_id != query_id:
                yield (
                    int.from_bytes(code) ^ int.from_bytes(codes[query_id])
                ).bit_count(), vec_id

    return {query_id: sorted(iter_distances(query_id))[:k] for query_id in query_ids}


def test_recall_on_sample_embeddings(spark, data_dirs):
    rows = collect_records(queries.read(spark, data_dirs["sf0.1"], "embeddings"))
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    results_df = queries.nearest_embeddings(spark, data_dirs["sf0.1"])
    assert (
        recall(
            results_df, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
        )
        >= 0.95
    )


def test_measured_recall_matches_brute_force_reference(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(900, 48)).tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    low_recall_index = build_index(
        vectors_df, IndexSettings(replicas=1, recall=0.3, block_size=200)
    )
    queries_df = vectors_df.filter("vec_id < 20")
    expected = recall(
        search(low_recall_index, queries_df, 5), vectors, list(range(20)), 5
    )
    assert (
        measure_recall(low_recall_index, queries_df, 5) == pytest.approx(expected)
        and expected < 0.9
    )


def test_search_on_clustered_vectors_probes_few_lists_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + 0.2 * rng.normal(
        size=(3000, 16)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(
        vectors_df, IndexSettings(sample_size=1500, list_size=30, block_size=100)
    )
    assert (
        index.postings.count() == 3000
        and index.postings.filter("size(lists) > 1").count() > 100
    )
    probe_counts = [
        len(index.graph.search(point / np.linalg.norm(point), index.ratio, 1))
        for point in points[:100]
    ]
    assert np.mean(probe_counts) < len(index.graph.centroids) / 10
    results_df = search(index, vectors_df.filter("vec_id % 50 = 0"), 5)
    assert recall(results_df, vectors, list(range(0, 3000, 50)), 5) >= 0.95
    assert [vec_id for _, vec_id in group_by_query(results_df, "score")[150]] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_invalid_vectors_are_ignored(spark):
    valid = {1: [1.0, 2.0], 2: [1e200, 0.0], 3: [-1e-200, 1e-200], 4: [0.5, 0.5]}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    bad_id_rows = [(1, [1.0, 2.0]), (4, [9.0, 1.0]), (None, [1.0, 1.0])]
    df = with_conflicting_columns(
        table(
            spark,
            [*valid.items(), *enumerate(invalid, 10), *bad_id_rows],
            VECTORS_SCHEMA,
        )
    )
    assert recall(search(build_index(df), df, 5), valid, list(valid), 5) == 1


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_neighbours(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert collect_records(search(build_index(vectors_df), vectors_df, 5)) == []
    codes_df = vectors_df.select("vec_id", sign_code("embedding").alias("code"))
    assert collect_records(nearest_codes(codes_df, codes_df, 5)) == []


def test_posting_lists_are_balanced_and_graph_search_finds_nearby_centroids():
    rng = np.random.default_rng(0)
    points = np.concatenate(
        [rng.normal(size=(4000, 8)), 3 + 0.01 * rng.normal(size=(4000, 8))]
    )
    graph = CentroidGraph.over(fit_balanced_centroids(points, 400, rng), rng)
    assert (
        max(Counter(find_nearest(points, graph.centroids, 1)[0].ravel()).values())
        < 3 * 20
    )
    for point in points[::100]:
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        assert (
            sorted(graph.search(point, 1.5, 1))
            == np.flatnonzero(distances <= 1.5 * distances.min()).tolist()
        )


def test_query_probes_few_cells_of_large_table():
    layout = SegmentLayout.for_table(bits=64, rows=10**10, cell_rows=1 << 14)
    query = pa.record_batch({"id": [1], "code": [b"any code"], "limit": [64]})
    cells = np.concatenate([probes["cell"] for probes in layout.probes(3, [query])])
    assert len(set(cells)) == len(cells) < 0.002 * (layout.count << layout.cell_bits)


@pytest.mark.parametrize(("size", "block_size"), [(1, 8), (3, 40), (17, 100)])
def test_multi_cell_search_is_exact_with_skewed_codes_and_dirty_rows(
    spark, size, block_size
):
    rng = np.random.default_rng(size)
    hot_code = b"h" * size
    codes = {
        i: (hot_code, hot_code[1:] + rng.bytes(1), rng.bytes(size))[i % 3]
        for i in range(900)
    }
    dirty = [
        (None, hot_code),
        (2000, None),
        (2020, b""),
        (2040, hot_code + b"longer"),
        (0, hot_code),
        (3, b"z" * size),
    ]
    codes_df = with_conflicting_columns(
        table(spark, [*codes.items(), *dirty], CODES_SCHEMA)
    )
    results_df = nearest_codes(
        codes_df, codes_df.filter("vec_id % 20 = 0"), 4, block_size
    )
    assert group_by_query(results_df, "distance") == hamming_brute_force(
        codes, [i for i in codes if i % 20 == 0], 4
    )


def test_sign_codes(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0, 3.0],
        [1.0, None],
        [math.nan],
        [],
        None,
    ]
    codes_df = table(spark, enumerate(vectors), VECTORS_SCHEMA).select(
        sign_code("embedding").alias("code")
    )
    assert [row["code"] for row in collect_records(codes_df)] == [
        b"\x90\x80",
        None,
        None,
        None,
        None,
    ]


def test_hamming_search_is_exact_on_sample_embeddings(spark, data_dirs):
    rows = collect_records(queries.read(spark, data_dirs["sf0.1"], "embeddings"))
    codes = {
        row["vec_id"]: np.packbits(np.array(row["embedding"]) > 0).tobytes()
        for row in rows
    }
    expected = hamming_brute_force(
        codes, [vec_id for vec_id in codes if vec_id % 20 == 0], 10
    )
    assert (
        group_by_query(
            queries.nearest_sign_codes(spark, data_dirs["sf0.1"]), "distance"
        )
        == expected
    )
