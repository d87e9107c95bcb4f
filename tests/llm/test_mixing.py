from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import index_by_key, collect_records
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, documents, words_of
from tillhouse.llm import queries
from tillhouse.llm.mixing import apply_mix, plan_mix
from tillhouse.llm.quotas import compute_capped_targets, route_quotas

PATTERNS = [pattern for size in (1, 2, 3) for pattern in combinations("abc", size)]


def test_redistributes_excess_until_no_source_exceeds_cap():
    # Initial targets are 500, 200, 100 and 200. Source "b" exceeds its cap only after redistribution.
    targets = compute_capped_targets(
        {"a": 10, "b": 90, "c": 400, None: 500},
        {"a": 5, "b": 2, "c": 1, None: 2},
        1000,
        3,
    )
    assert targets == pytest.approx({"a": 30, "b": 270, "c": 700 / 3, None: 1400 / 3})


def test_assigns_shared_documents_to_source_without_exclusive_documents():
    flows = route_quotas({("a", "b"): 80, ("a",): 80}, {"a": 80, "b": 80}, 3)
    assert flows == {("a", "b"): {"b": 80}, ("a",): {"a": 80}}


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from(PATTERNS), st.integers(0, 40), max_size=5),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 90))),
)
def test_quota_routing_minimizes_repetition(sizes, quotas):
    """A flow minimizes convex cost if, when capped at each repetition level, its value equals the minimum cut."""
    flows = route_quotas(sizes, quotas, 2)
    assert all(
        sum(flow.get(source, 0) for flow in flows.values()) <= quotas[source]
        for source in quotas
    )
    assert all(
        sum(flow.values()) <= 2 * sizes[pattern] for pattern, flow in flows.items()
    )
    for eighths in range(1, 17):
        capacities = {pattern: size * eighths // 8 for pattern, size in sizes.items()}
        cuts = [
            sum(map(quotas.get, saturated))
            + sum(
                capacity
                for pattern, capacity in capacities.items()
                if set(pattern) - set(saturated)
            )
            for saturated in [(), *PATTERNS]
        ]
        assert sum(
            min(sum(flow.values()), capacities[pattern])
            for pattern, flow in flows.items()
        ) == min(cuts)


def test_overlapping_sources_meet_quotas_regardless_of_partitioning(spark):
    tags = ["web", "web", "web", "web,code", "web,news", "news", "code,web,news"]
    rows = [
        (doc_id, "word " * (1 + doc_id * 7 % 40), None, tags[doc_id % 7])
        for doc_id in range(3000)
    ]

    def build_plan(partitions: int, seed: int):
        docs = documents(spark, rows).repartition(partitions)
        return plan_mix(
            docs, {"web": 1, "code": 4, "news": 2}, F.split("source", ","), seed=seed
        )

    mix = build_plan(2, seed=0)
    sampled_sizes = Counter()
    plan_by_id = index_by_key(mix.documents, "doc_id")
    for row in plan_by_id.values():
        assert (
            set(row["taken_for"]) <= set(row["sources"])
            and row["copies"] == len(row["taken_for"]) <= 3
        )
        for source in row["taken_for"]:
            sampled_sizes[source] += row["size"]
    assert sampled_sizes == pytest.approx(
        {row["source"]: row["target"] for row in collect_records(mix.sources)}, abs=5
    )
    assert (
        index_by_key(build_plan(5, seed=0).documents, "doc_id")
        == plan_by_id
        != index_by_key(build_plan(2, seed=1).documents, "doc_id")
    )


def test_resamples_edge_case_corpus_according_to_plan(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = plan_mix(docs, queries.cycling_weights)
    plan_by_id = {
        row["doc_id"]: (row["size"], row["copies"])
        for row in collect_records(mix.documents)
    }
    assert plan_by_id == {
        9001: (0, 0),
        9002: (0, 0),
        9003: (0, 0),
        9004: (200_000, 1),
        9005: (60, 3),
        9006: (61, 3),
    }
    expected = [
        row
        for row in collect_records(documents(spark, EDGE_CASE_DOCUMENTS))
        for _ in range(plan_by_id[row["doc_id"]][1])
    ]
    assert collect_records(apply_mix(docs, mix).orderBy("doc_id")) == expected


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, []), queries.cycling_weights)
    assert collect_records(mix.documents) == collect_records(mix.sources) == []


def test_sample_corpus_meets_targets_within_tolerance(spark, data_dirs):
    docs = index_by_key(queries.read(spark, data_dirs["sf0.01"], "documents"), "doc_id")
    rows = collect_records(queries.source_mix(spark, data_dirs["sf0.01"]))
    sampled_sizes = Counter()
    source_sizes = Counter()
    for row in rows:
        doc = docs.pop(row["doc_id"])
        assert row["taken"] <= 3 * row["size"] == 3 * len(words_of(doc["text"]))
        sampled_sizes[doc["source"]] += row["taken"]
        source_sizes[doc["source"]] += row["size"]
    targets = {row["source"]: row["target"] for row in rows}
    assert not docs and source_sizes == {
        row["source"]: row["source_size"] for row in rows
    }
    assert sum(targets.values()) == pytest.approx(sum(source_sizes.values()))
    assert [
        targets[source] / targets["src10"] for source in ("src0", "src1")
    ] == pytest.approx([5, 2])
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
