"""Deduplicate passages across a corpus by hashing sliding windows of sentences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import deduplicate_by_id
from tillhouse.llm.tasks import (
    Columns,
    make_array_udf,
    concat_column_batches,
    map_batches,
)
from tillhouse.llm.text import (
    ODD_MULTIPLIER,
    Words,
    mix64,
    counts_to_offsets,
    mark_run_starts,
    iter_text_slices,
)

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
_SECOND_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)

_SPAN_SCHEMA = pa.schema(
    {
        "fingerprint": pa.int64(),
        "check": pa.int32(),
        "doc_id": pa.int64(),
        "place": pa.int64(),
        "is_later": pa.bool_(),
    }
)
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CLEANED_TYPE = pa.struct({"text": pa.string(), "removed": _RANGES_TYPE})


@dataclass(frozen=True)
class SpanRule:
    """Rules for splitting text into sentences and choosing the sentence windows to compare.

    A window needs `sentences` sentences and `min_bytes` bytes of words, so that a few stock phrases
    do not count as a passage, or else `enough_bytes` bytes in any number of sentences. Each sentence
    starts one such window and ends another, both as short as possible.

    A duplicate passage may start or end mid-sentence, so each window is clipped to the `reach` of its
    anchor sentence. A sentence truncated by clipping is not covered by the span. Every complete sentence
    in a passage longer than `passage_words` words is then covered by a span contained in that passage.

    A sentence ends at a newline or after a word ending in . ! or ?, optionally followed by a closing
    quote or bracket. Sentences longer than `run_on_words` words are also split about every eight words
    by word hash (content-defined chunking), so copies of unpunctuated text get the same boundaries.
    Anything still too long, such as a short phrase repeated many times, is split after every word.
    """

    sentences: int = 3
    min_bytes: int = 120
    enough_bytes: int = 160
    passage_words: int = 50
    run_on_words: int = 50

    def sentence_offsets(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each sentence's first word, followed by the total word count."""
        data = np.frombuffer(words.data, np.uint8)
        last_byte = data[words.ends - 1]
        is_boundary = np.append(
            True,
            _IS_SENTENCE_TERMINATOR[last_byte]
            | (
                _IS_CLOSING_PUNCTUATION[last_byte]
                & _IS_SENTENCE_TERMINATOR[data[words.ends - 2]]
            ),
        )
        is_boundary[
            np.searchsorted(words.ends, np.flatnonzero(data == ord("\n")), side="right")
        ] = True
        for split_mask in (hashes & np.uint64(7) == 0, True):
            lengths = np.diff(np.flatnonzero(is_boundary))
            is_boundary[1:] |= (
                np.repeat(lengths > self.run_on_words, lengths) & split_mask
            )
        return np.flatnonzero(is_boundary)

    def reach(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum span length in words for each anchor sentence.

        This is the sentence plus half of a passage's remaining words, since at least half lie on one side of it.
        """
        return np.maximum(word_counts, (self.passage_words + word_counts) // 2 + 1)

    def spans(
        self, sentence_offsets: np.ndarray, cumulative_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices of each distinct span.

        The caller must drop spans that cross a document boundary.
        """
        sentence_idx = np.arange(len(sentence_offsets) - 1)
        min_bytes_end, enough_bytes_end = (
            np.searchsorted(cumulative_bytes, cumulative_bytes[:-1] + size)
            for size in (self.min_bytes, self.enough_bytes)
        )
        window_end = np.minimum(
            np.maximum(sentence_idx + self.sentences, min_bytes_end), enough_bytes_end
        )
        # The shortest window ending at a sentence shares its start with the last forward window ending at or before it.
        window_start = np.searchsorted(window_end, sentence_idx + 1, side="right") - 1
        # Windows that never reach the minimum length map to out-of-bounds sentinels and are filtered out below.
        boundaries = np.append(sentence_offsets, [sentence_offsets[-1] + 1, -1])
        starts = sentence_offsets[:-1]
        ends = sentence_offsets[1:]
        max_words = self.reach(np.diff(sentence_offsets))
        span_starts = np.append(
            starts, np.maximum(boundaries[window_start], ends - max_words)
        )
        span_ends = np.append(
            np.minimum(boundaries[window_end], starts + max_words), ends
        )
        packed_spans = np.sort(
            (span_starts << 32 | span_ends)[
                (span_starts >= 0) & (span_ends <= sentence_offsets[-1])
            ]
        )
        return np.divmod(packed_spans[mark_run_starts(packed_spans)], 1 << 32)


def _range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64
) -> np.ndarray:
    """Compute a polynomial hash of each word range using prefix sums."""
    powers = np.cumprod(np.full(len(hashes) + 1, base))
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1]))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(len(powers), _modular_inverse(base)))[starts]
    )


def _modular_inverse(odd_value: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd_value), -1, 1 << 64))


def _hash_spans(rule: SpanRule, docs: pa.RecordBatch) -> Columns:
    words = Words.of(pc.ascii_lower(docs["text"]))
    hashes = words.hashes()
    sentence_offsets = rule.sentence_offsets(words, hashes)
    starts, ends = rule.spans(
        sentence_offsets, counts_to_offsets(words.ends - words.starts)[sentence_offsets]
    )
    doc_idx = np.searchsorted(words.offsets, starts, side="right") - 1
    within_doc = ends <= words.offsets[doc_idx + 1]
    doc_idx = doc_idx[within_doc]
    starts = starts[within_doc]
    ends = ends[within_doc]
    # `place` packs the byte range of a span's complete sentences, including trailing whitespace, into one integer.
    aligned_starts = sentence_offsets[np.searchsorted(sentence_offsets, starts)]
    aligned_ends = sentence_offsets[
        np.searchsorted(sentence_offsets, ends, side="right") - 1
    ]
    start_byte = words.starts[aligned_starts] - words.text_starts[doc_idx]
    next_word_start = np.append(words.starts, len(words.data))[aligned_ends]
    end_byte = (
        np.minimum(next_word_start, words.text_starts[doc_idx + 1] - 1)
        - words.text_starts[doc_idx]
    )
    return {
        "fingerprint": _range_hashes(hashes, starts, ends, ODD_MULTIPLIER).view(
            np.int64
        ),
        "check": _range_hashes(hashes, starts, ends, _SECOND_MULTIPLIER).astype(
            np.int32
        ),
        "doc_id": docs["doc_id"].to_numpy()[doc_idx],
        "place": start_byte << 32 | end_byte,
    }


def _extract_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield all spans, flagging duplicates within a batch and rekeying them by doc_id to avoid skew."""
    for batch in batches:
        spans = concat_column_batches(
            [
                _hash_spans(rule, batch[row_slice])
                for row_slice in iter_text_slices(batch["text"])
            ]
        )
        sorted_hashes = np.sort(spans["fingerprint"])
        candidate_idx = np.flatnonzero(
            pc.is_in(
                spans["fingerprint"],
                pa.array(sorted_hashes[~mark_run_starts(sorted_hashes)]),
            )
        )
        candidate_idx = candidate_idx[
            np.lexsort(
                [
                    spans[name][candidate_idx]
                    for name in ("place", "doc_id", "check", "fingerprint")
                ]
            )
        ]
        is_duplicate = np.zeros(len(sorted_hashes), bool)
        is_duplicate[candidate_idx] = ~mark_run_starts(
            spans["fingerprint"][candidate_idx], spans["check"][candidate_idx]
        )
        spans["fingerprint"][is_duplicate], spans["check"][is_duplicate] = (
            spans["doc_id"][is_duplicate],
            0,
        )
        yield {**spans, "is_later": is_duplicate}


def _remove_ranges(text: bytes, places: list[int]) -> dict:
    merged_ranges: list[list[int]] = []
    for start, end in (
        divmod(packed_range, 1 << 32) for packed_range in sorted(places)
    ):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    segments = []
    removed_ranges = []
    byte_offset = 0
    char_offset = 0
    for start, end in merged_ranges:
        segments.append(text[byte_offset:start].decode())
        char_start = char_offset + len(segments[-1])
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode())
        removed_ranges.append({"start": char_start, "end": char_offset})
    return {
        "text": "".join(segments) + text[byte_offset:].decode(),
        "removed": removed_ranges,
    }


def _remove_ranges_batch(texts: pa.Array, places: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.binary()), places)
    cleaned = [
        (
            _remove_ranges(text.as_py(), ranges.values.to_numpy().tolist())
            if ranges.is_valid
            else None
        )
        for text, ranges in rows
    ]
    return pa.array(cleaned, _CLEANED_TYPE)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans, returning doc_id, text, `removed` (code point ranges) and removed_chars.

    Spans are compared by a 96-bit hash of their words, ignoring whitespace and ASCII case. The first
    occurrence by doc_id and position is kept. Every sentence covered by a later occurrence is removed,
    even within the same document. Duplicates are resolved within each batch first to limit skew, so a
    passage found in a third of the corpus sends only one row per batch to its task. Texts are shuffled
    once, for the join with their removal ranges.

    Null texts and texts shorter than a span are unchanged, and a fully duplicated text becomes empty.
    Rows with a null doc_id are dropped, and the smallest text is used when a doc_id is duplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    occurrence = F.row_number().over(
        Window.partitionBy("fingerprint", "check").orderBy("doc_id", "place")
    )
    removals = (
        map_batches(docs, partial(_extract_spans, rule), _SPAN_SCHEMA)
        .withColumn("occurrence", occurrence)
        .filter("is_later OR occurrence > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )
    remove_ranges_udf = make_array_udf(
        docs.sparkSession, _remove_ranges_batch, _CLEANED_TYPE
    )
    text_to_clean = F.when(F.col("places").isNotNull(), F.col("text"))
    cleaned = docs.join(removals, "doc_id", "left").withColumn(
        "cleaned", remove_ranges_udf(text_to_clean, "places")
    )
    removed_ranges = F.coalesce("cleaned.removed", F.array())
    removed_chars = F.aggregate(
        removed_ranges,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        F.coalesce("cleaned.text", "text").alias("text"),
        removed_ranges.alias("removed"),
        removed_chars.alias("removed_chars"),
    )
