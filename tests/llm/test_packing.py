import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import collect_records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_prose
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_slots,
    tokenize_into_pieces,
)
from tillhouse.llm.tokens import BulkTokenizer

TEXT_FRAGMENTS = [
    *"aZé×ß1 .,'\n\t\0\xa0\x85\x1c語я😀\u2003",
    "'s",
    "'ll",
    " the",
    "  ",
    "<|endoftext|>",
    "\r\n",
]


def tokenizer_file(name: str = queries.TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_tokenizers(
    name: str, special_tokens_as_text: bool
) -> tuple[Tokenizer, BulkTokenizer]:
    reference = Tokenizer.from_file(tokenizer_file(name))
    reference.encode_special_tokens = special_tokens_as_text
    return reference, BulkTokenizer(
        Path(tokenizer_file(name)).read_text("utf-8"), special_tokens_as_text
    )


def expected_token_ids(text: str | None) -> list[int]:
    return [
        *both_tokenizers(queries.TOKENIZER_NAME, False)[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


def assert_same_token_ids(
    texts: list,
    name: str = queries.TOKENIZER_NAME,
    special_tokens_as_text: bool = False,
):
    reference, bulk = both_tokenizers(name, special_tokens_as_text)
    batches = bulk.encode(pa.array(texts, pa.string()))
    actual = [
        text_ids.tolist()
        for ids, offsets in batches
        for text_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous(pieces: list[dict], capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    ),
    st.booleans(),
)
def test_bulk_tokenizer_matches_reference(texts, special_tokens_as_text):
    assert_same_token_ids(texts, special_tokens_as_text=special_tokens_as_text)


def test_bulk_tokenizer_matches_reference_on_unicode_and_long_runs():
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x32000, 7))
    ]
    assert_same_token_ids(
        [f"a{char}'s {char} 1{char}{char}  .{char}" for char in characters]
    )
    assert_same_token_ids([" " * 50_000 + "x", "ab" * 25_000, "7" * 2000, "\n " * 1000])


def test_bulk_tokenizer_falls_back_for_other_tokenizer_types():
    assert_same_token_ids(
        [random_prose(1, 50), None, "Two  Words"], "word_bpe_49k.json"
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 24), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    planned_loads = Counter()
    for slots in plan_slots(Counter(lengths), 24):
        for rank in range(slots.end_rank - slots.first_rank):
            planned_loads[
                slots.first_sequence + rank // slots.per_sequence
            ] += slots.length
    assert sorted(planned_loads.values()) == sorted(bin_loads)


def test_plan_size_is_bounded_regardless_of_corpus_size():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**12) for length in range(1, 2049)}, 2048
            )
        )
        < 3 * 2048
    )


def test_packing_preserves_all_rows_of_edge_case_corpus(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(7, "a hot row")] * 200,
        *((seed, random_prose(seed, seed)) for seed in range(10, 90)),
    ]
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), tokenizer_file(), 128, 0), 128
    )
    assert_contiguous(collect_records(packed), 128)
    actual, expected = Counter(), Counter()
    for sequence in collect_records(assemble_sequences(packed)):
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        for piece in sequence["pieces"]:
            actual[
                piece["doc_id"],
                piece["piece"],
                tuple(ids[piece["offset"] :][: piece["length"]]),
            ] += 1
    for doc_id, text, *_ in rows:
        ids = expected_token_ids(text)
        ends = sorted(range(len(ids), 0, -128))
        expected.update(
            (doc_id, piece, tuple(ids[max(end - 128, 0) : end]))
            for piece, end in enumerate(ends)
        )
    assert actual == expected


def test_empty_input_returns_no_pieces(spark):
    assert collect_records(queries.sequence_layout(documents(spark, []))) == []


def test_packs_sample_corpus_with_near_full_utilization(spark, data_dirs):
    tokens_by_doc = {
        row["doc_id"]: expected_token_ids(row["text"])
        for row in collect_records(
            queries.read(spark, data_dirs["sf0.01"], "documents")
        )
    }
    pieces = collect_records(queries.packed_documents(spark, data_dirs["sf0.01"]))
    packed_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        token_ids = tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert (piece["start"], piece["ids_crc32"]) == (
            packed_lengths[piece["doc_id"]],
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        packed_lengths[piece["doc_id"]] += piece["length"]
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        assert_contiguous(pieces, 2048)
        <= 1.005 * sum(packed_lengths.values()) / 2048 + 1
    )
