"""All credentials in this file are fake test values."""

import hashlib
import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import index_by_key, collect_records
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tillhouse.llm import queries
from tillhouse.llm.guess_cost import (
    MATCH_PENALTY_BITS,
    UNGUESSABLE_BITS,
    GuessCostEstimator,
    brute_force_bits,
)
from tillhouse.llm.secret_scan import (
    SecretScanner,
    common_words,
    find_secrets,
    redact_secrets,
)

STRONG_PASSWORD = "x7#Qm!v9Lr2&"


def expected_pattern_spans(text: str, assign_group: int = 2) -> list[tuple]:
    pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(assign_group))
        for match in re.finditer(pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon1987-03-14", ["word", "date"]),
        ("zxcvbnm", ["walk"]),
        ("k9k9k9k9k9k9", ["brute_force", "repeat"]),
        ("Summer2019#q", ["word", "date", "brute_force"]),
        ("", []),
    ],
)
def test_values_split_into_expected_patterns(value, kinds):
    assert [match.kind for match in GuessCostEstimator().cheapest_split(value)] == kinds


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["admin", "Te5t", "1999", "0102", "asd", "f", "aa", "x", "#", "İ"]
        ),
        max_size=7,
    )
)
def test_split_minimizes_guess_cost(parts):
    value = "".join(parts)
    estimator = GuessCostEstimator()
    patterns = [match for matches in estimator.patterns(value) for match in matches]

    @cache
    def min_cost(start: int) -> float:
        brute_force = [
            (end, sum(map(brute_force_bits, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        matched = [
            (match.end, match.bits) for match in patterns if match.start == start
        ]
        return min(
            (
                bits + MATCH_PENALTY_BITS + min_cost(end)
                for end, bits in brute_force + matched
            ),
            default=0,
        )

    assert estimator.bits(value) == pytest.approx(min_cost(0))
    assert (
        "".join(
            value[match.start : match.end] for match in estimator.cheapest_split(value)
        )
        == value
    )


def test_guess_cost_of_long_values_matches_full_split():
    estimator = GuessCostEstimator()
    repetitive_value = "admin" + "k9" * 2000 + "1999"
    expected_bits = sum(
        match.bits + MATCH_PENALTY_BITS
        for match in estimator.cheapest_split(repetitive_value)
    )
    assert estimator.bits(repetitive_value) == pytest.approx(expected_bits, abs=0.1)
    assert estimator.bits("x" * 4_000_000) < 30
    assert estimator.bits("x" * 1_000_000 + LONG_TEXT) == UNGUESSABLE_BITS


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                "ToKen",
                "api_key",
                "ſecret",
                *"=: '\"é😀-",
                "abc",
                "0f" * 6,
                "AKIA",
                "Z9" * 4,
            ]
        )
    )
)
def test_fixed_pattern_spans_equal_leftmost_regex_matches(parts):
    (spans,) = SecretScanner().spans(pa.array(["".join(parts)]))
    assert [
        span[:3] for span in spans if span.kind != "credential"
    ] == expected_pattern_spans("".join(parts))


@pytest.mark.parametrize(
    "context",
    [
        "DB_PASS={}",
        "pwd: '{}'",
        "é the password is {}.",
        "run --token {} now",
        "ftp://me:{}@host.example",
    ],
)
def test_only_hard_to_guess_values_are_flagged_in_credential_context(context):
    values = [
        STRONG_PASSWORD,
        "changeme",
        "xxxxxxxxxxxxxxxx",
        "qwertyuiop",
        "your_password_here",
        "unavailable",
    ]
    texts = [context.format(value) for value in values]
    findings = SecretScanner(["unavailable"]).spans(pa.array(texts))
    assert [
        text[span.start : span.end]
        for text, spans in zip(texts, findings)
        for span in spans
    ] == [STRONG_PASSWORD]


def test_common_words_are_counted_across_documents(spark):
    rows = [
        (doc_id, f"Öfter, öfter seldom {'rare' * (doc_id == 3)} a1 to")
        for doc_id in range(9)
    ]
    assert common_words(documents(spark, [*rows, (9, None)])) == ["öfter", "seldom"]


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    text_with_secrets = (
        f'{LONG_TEXT} token = "{"3f9a" * 8}" and pwd={STRONG_PASSWORD} end'
    )
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, text_with_secrets)])
    scanner = SecretScanner()
    redacted_df = redact_secrets(docs_df, scanner)
    *other_rows, redacted_row = collect_records(redacted_df)
    assert (
        redacted_row["text"]
        == f'{LONG_TEXT} token = "[REDACTED]" and pwd=[REDACTED] end'
    )
    assert other_rows == collect_records(docs_df)[:-1]
    assert all(
        row["secrets"] == []
        for row in collect_records(find_secrets(redacted_df, scanner))
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_records(find_secrets(documents(spark, []))) == []


def test_reported_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = [
        (f'é😀 Token = "{"0" * 24}"', [1, 0, 1], "assign:3:36,hex:12:36", ""),
        (
            f"secret=AKIA{'A' * 16} passwd: admin",
            [1, 1, 0],
            "assign:0:27,access:7:27",
            "",
        ),
        (f"{'0' * 23}api_key=abcdef", [1, 0, 1], "hex:0:24,assign:23:37", ""),
        ("pwd=token=x7Qmv9Lr2k", [1, 0, 0], "assign:4:20", ",credential:4:20"),
        (None, [0, 0, 0], "", ""),
    ]
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    findings = index_by_key(queries.secret_findings(spark, str(tmp_path)), "doc_id")
    assert len(findings) == len(cases)
    for doc_id, (_, counts, pattern_spans, credential_spans) in enumerate(cases):
        digest = hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert list(findings[doc_id].values()) == [
            doc_id,
            *counts,
            digest,
            pattern_spans + credential_spans,
        ]


def test_findings_in_sample_corpus(spark, data_dirs):
    findings = index_by_key(
        queries.secret_findings(spark, data_dirs["sf0.01"]), "doc_id"
    )
    for doc in collect_records(queries.read(spark, data_dirs["sf0.01"], "documents")):
        row, spans = findings[doc["doc_id"]], expected_pattern_spans(
            doc["text"], assign_group=0
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"])
            == formatted_spans
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
    assert any("credential" in row["spans"] for row in findings.values())
