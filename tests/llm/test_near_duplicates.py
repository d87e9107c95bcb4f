import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import index_by_key, collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    ascii_lower,
    reference_components,
    documents,
    random_words,
    table,
    words_of,
)
from tillhouse.llm import queries, set_overlap
from tillhouse.llm.linking import connected_components, link_blocks, link_loose
from tillhouse.llm.near_duplicates import (
    SYMBOL_DTYPE,
    SignatureLayout,
    near_duplicate_groups,
    shingle_sets,
    cluster_signatures,
)


def brute_force(texts: dict[int, str | None], threshold: str) -> dict[int, dict]:
    shingles_by_id = {}
    for doc_id, text in texts.items():
        words = words_of(ascii_lower(text))
        shingles_by_id[doc_id] = {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingles_by_id.items(), 2
        )
        if (overlap := len(left_set & right_set))
        and Fraction(overlap, len(left_set | right_set)) >= Fraction(threshold)
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles_by_id[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in reference_components(texts, edges).items()
    }


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> str:
    edit_indices = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


def compute_component_roots(edges, ids) -> dict[int, int]:
    return {node: node for node in ids} | {
        row["id"]: row["root"] for row in collect_records(connected_components(edges))
    }


def test_groups_match_brute_force(spark):
    base_words = random_words(1, 120)
    chain_words = random_words(2, 400)
    boundary_words = random_words(3, 24)
    texts = [
        *(apply_random_edits(base_words, 1 + seed % 3, seed) for seed in range(420)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *["Same\twords HERE", "same  words\nhere"] * 30,
        "É short",
        "é short",
        # A Jaccard similarity of 17/20 is exactly at the threshold; 16/20 is below it.
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:21], boundary_words[4:])
        ),
    ]
    random.Random(0).shuffle(texts)
    actual = near_duplicate_groups(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), threshold=0.85
    )
    expected = brute_force(
        dict([*enumerate(texts), *(row[:2] for row in EDGE_CASE_DOCUMENTS)]), "0.85"
    )
    assert index_by_key(actual, "doc_id") == expected


def test_sample_corpus_matches_brute_force(spark, data_dirs):
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_records(
            queries.read(spark, data_dirs["sf0.01"], "documents")
        )
    }
    assert index_by_key(
        queries.near_duplicate_documents(spark, data_dirs["sf0.01"]), "doc_id"
    ) == brute_force(texts, "0.85")


def test_empty_input_returns_no_groups(spark):
    assert collect_records(near_duplicate_groups(documents(spark, []))) == []


def test_join_finds_pairs_with_evenly_spread_mismatches_at_max_distance(spark):
    layout = SignatureLayout.for_similarity(0.85)
    rng = np.random.default_rng(0)
    rows = []
    for pair in range(2 * layout.symbols):
        signature = rng.integers(1 << 16, size=(layout.chunks, layout.width)).astype(
            SYMBOL_DTYPE
        )
        mismatches = rng.random(signature.shape).argsort(axis=1) < 2
        if pair < layout.symbols:
            mismatches[pair // layout.width] = (
                np.arange(layout.width) == pair % layout.width
            )
        rows += [
            (2 * pair, signature.tobytes()),
            (2 * pair + 1, (signature ^ mismatches).tobytes()),
        ]
    clusters = collect_records(
        cluster_signatures(table(spark, rows, "id long, item binary"), layout)
    )
    assert {row["id"]: row["family"] for row in clusters} == {
        node: node - node % 2 for node in range(2 * layout.symbols)
    }


def test_signature_distances_follow_binomial_distribution():
    layout = SignatureLayout.for_similarity(0.8)
    pairs = [
        (words, words[:84])
        for words in (random_words(seed, 104) for seed in range(1500))
    ]
    signatures = layout.sign(
        *shingle_sets(
            pa.array([" ".join(words) for pair in pairs for words in pair]), 5
        )
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * layout.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * layout.symbols, rel=0.12)
    assert distances.max() <= layout.max_distance


def test_blocking_and_tiling_preserve_connectivity_in_large_group(spark):
    layout = SignatureLayout(chunks=1, width=6)
    items = [
        row.tobytes()
        for row in np.random.default_rng(1)
        .integers(4, size=(300, 6))
        .astype(SYMBOL_DTYPE)
    ]
    members = spark.range(300).selectExpr(
        "id", "1L AS group", "300L AS group_rows", "3600L AS group_bytes"
    )
    items_df = table(spark, enumerate(items), "id long, item binary")
    edges, unresolved = link_blocks(members, items_df, layout.are_close, 8)
    edges = edges.union(link_loose(unresolved, members, items_df, layout.are_close, 64))
    assert compute_component_roots(edges, range(300)) == reference_components(
        range(300), np.argwhere(layout.are_close(items, items)).tolist()
    )


def test_edge_count_is_linear_for_exact_duplicates(spark):
    members = spark.range(5000).selectExpr(
        "id", "1L AS group", "5000L AS group_rows", "60000L AS group_bytes"
    )
    items_df = spark.range(5000).selectExpr("id", "binary('twelve bytes') AS item")
    edges, unresolved = link_blocks(
        members, items_df, SignatureLayout(chunks=1, width=6).are_close
    )
    assert edges.count() < 2 * 5000 and unresolved.isEmpty()
    assert set(compute_component_roots(edges, range(5000)).values()) == {0}


def test_prunes_candidates_in_large_group_before_pairwise_comparison(
    spark, monkeypatch
):
    original, compared_ids = random_words(0, 204), []

    def link_loose_spy(unresolved, *args):
        compared_ids.extend(row["id"] for row in collect_records(unresolved))
        return link_loose(unresolved, *args)

    # Adding 25 words gives Jaccard 0.89 to the original and 0.8 between copies; 40 gives only 0.83 to the original.
    above_threshold = [
        " ".join(original + random_words(seed, 25 * (seed != 300)))
        for seed in range(1, 501)
    ]
    below_threshold = [
        " ".join(original + random_words(seed, 40)) for seed in range(501, 1001)
    ]
    monkeypatch.setattr(set_overlap, "link_loose", link_loose_spy)
    docs = documents(
        spark,
        enumerate(
            [
                *above_threshold,
                *below_threshold,
                *(f"{text} twin" for text in below_threshold[:10]),
            ]
        ),
    )
    actual = {
        row["doc_id"]: row["component_id"]
        for row in collect_records(near_duplicate_groups(docs, threshold=0.85))
    }
    assert actual == dict(enumerate([*[0] * 500, *range(500, 1000), *range(500, 510)]))
    assert compared_ids and set(compared_ids) <= {*range(500, 510), *range(1000, 1010)}


def test_long_path_forms_single_component(spark):
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = table(
        spark,
        [(max(pair), min(pair)) for pair in zip(path, path[1:])],
        "id long, root long",
    )
    assert set(compute_component_roots(edges, path).values()) == {-100}
