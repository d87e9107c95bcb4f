import random
import re
from itertools import accumulate

import pytest

from tests.comparison import index_by_key, collect_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    random_prose,
    random_words,
    words_of,
)
from tillhouse.llm import queries
from tillhouse.llm.repeated_spans import SpanRule, remove_repeated_spans

WHOLE_SENTENCES = SpanRule(run_on_words=10**9)
SENTENCE_PATTERN = re.compile(
    r"""(?a)\S.*?(?:(?:(?<=[.!?])|(?<=[.!?]["')]))\s|\n|\Z)\s*"""
)


def brute_force(
    texts: dict[int, str | None], rule: SpanRule = WHOLE_SENTENCES
) -> dict[int, str | None]:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        sentences = list(SENTENCE_PATTERN.finditer(text or ""))
        words = [words_of(ascii_lower(sentence[0])) for sentence in sentences]
        indexed_words = [
            (index, word)
            for index, sentence_words in enumerate(words)
            for word in sentence_words
        ]
        starts = list(accumulate(map(len, words), initial=0))

        def find_span(index: int, step: int) -> tuple[int, int] | None:
            """Scan words forwards or backwards from sentence `index` until the span reaches the required length."""
            origin = pos = starts[index] if step > 0 else starts[index + 1] - 1
            remaining_words = rule.passage_words + 1 - len(words[index])
            span_bytes = 0
            while 0 <= pos < len(indexed_words):
                sentence_index, word = indexed_words[pos]
                span_bytes += len(word.encode())
                at_boundary = (
                    not starts[sentence_index]
                    <= pos + step
                    < starts[sentence_index + 1]
                )
                required_bytes = (
                    rule.min_bytes
                    if abs(sentence_index - index) + 1 >= rule.sentences
                    else rule.enough_bytes
                )
                extra_words = abs(pos - origin) + 1 - len(words[index])
                if (
                    at_boundary and span_bytes >= required_bytes
                ) or 2 * extra_words >= max(remaining_words, 0):
                    return min(origin, pos), max(origin, pos) + 1
                pos += step
            return None

        spans, removed = {
            find_span(index, step) for index in range(len(words)) for step in (1, -1)
        }, set()
        for start, end in sorted(spans - {None}):
            span_text = " ".join(word for _, word in indexed_words[start:end])
            if span_text in seen:
                removed.update(
                    index
                    for index, _ in indexed_words[start:end]
                    if start <= starts[index] and starts[index + 1] <= end
                )
            seen.add(span_text)
        retained_sentences = [
            sentence[0]
            for index, sentence in enumerate(sentences)
            if index not in removed
        ]
        cleaned[doc_id] = (
            text[: sentences[0].start()] + "".join(retained_sentences)
            if sentences
            else text
        )
    return cleaned


def assert_cleaned(
    actual, texts: dict[int, str | None], expected: dict[int, str | None]
) -> None:
    actual = index_by_key(actual, "doc_id")
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        text = texts[doc_id]
        assert row["removed_chars"] == len(text or "") - len(row["text"] or "")
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


@pytest.mark.parametrize("partitions", [1, 5])
def test_span_removal_matches_brute_force(spark, partitions):
    passages = [random_prose(seed, 70) for seed in (1, 2, 3)]
    texts = [
        *(
            f"{random_prose(n, 40)[: -(n % 2) or None]} {passages[n % 3]}\n{random_prose(-n, 9)}"
            for n in range(10, 60)
        ),
        passages[0].upper().replace(" ", " \t"),
        f'  (He said "{random_prose(4, 60)}") ' * 3,
        "Yes. " * 100,
        "Too short to count. Even twice. Really.",
        "Too short to count. Even twice. Really.",
    ]
    rows = random.Random(0).sample(list(enumerate(texts)), len(texts))
    texts_by_id = dict([*rows, *(row[:2] for row in EDGE_CASE_DOCUMENTS)])
    actual = remove_repeated_spans(
        documents(spark, [*rows, *EDGE_CASE_ROWS], partitions), WHOLE_SENTENCES
    )
    assert_cleaned(actual, texts_by_id, brute_force(texts_by_id))


def test_sample_corpus_matches_brute_force(spark, data_dirs):
    docs = queries.read(spark, data_dirs["sf0.01"], "documents")
    texts = {row["doc_id"]: row["text"] for row in collect_records(docs)}
    assert_cleaned(
        remove_repeated_spans(docs.repartition(4), WHOLE_SENTENCES),
        texts,
        brute_force(texts),
    )
    assert queries.documents_without_repeats(spark, data_dirs["sf0.01"]).count() == len(
        texts
    )


def test_keeps_first_occurrence_and_detects_unpunctuated_duplicates(spark):
    passage = random_prose(1, 80)
    run_on = " ".join(random_words(2, 200))
    rows = list(
        enumerate(
            [
                passage,
                passage,
                f"Before. {passage} After.",
                f"one {run_on} a",
                f"two {run_on} b",
            ],
            1,
        )
    )
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_records(remove_repeated_spans(documents(spark, rows)))
    }
    assert [actual[doc_id] for doc_id in (1, 2, 3, 4)] == [
        passage,
        "",
        "Before. After.",
        rows[3][1],
    ]
    assert actual[5].startswith("two") and len(words_of(actual[5])) < 50


def test_removes_all_complete_sentences_when_duplicate_starts_mid_sentence(spark):
    rows, expected = [], {}
    for seed in range(300):
        original = random_prose(seed + 1000, 90)
        passage = original.split()[20:71]
        sentence_ends = [
            index + 1 for index, word in enumerate(passage) if word.endswith(".")
        ] or [0]
        remaining_words = [*passage[: sentence_ends[0]], *passage[sentence_ends[-1] :]]
        rows += [
            (seed, original),
            (seed + 1000, " ".join(["before", *passage, "after"])),
        ]
        expected |= {
            seed: original,
            seed + 1000: " ".join(["before", *remaining_words, "after"]),
        }
    assert_cleaned(
        remove_repeated_spans(documents(spark, rows), WHOLE_SENTENCES),
        dict(rows),
        expected,
    )


def test_deduplicates_single_word_runs_regardless_of_hash(spark):
    word_runs = [" ".join([word] * 51) for word in "abcdefghijklmnop"]
    actual = index_by_key(
        remove_repeated_spans(documents(spark, list(enumerate(word_runs * 2)))),
        "doc_id",
    )
    assert [bool(actual[doc_id]["text"]) for doc_id in sorted(actual)] == [
        True
    ] * 16 + [False] * 16


def test_empty_input_returns_no_rows(spark):
    assert collect_records(remove_repeated_spans(documents(spark, []))) == []
