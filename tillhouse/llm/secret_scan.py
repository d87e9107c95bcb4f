"""Detect and redact secrets: fixed-pattern matches and hard-to-guess values in credential contexts.

Contexts such as `pwd: ...` or "the password is ..." mostly contain placeholders and ordinary words.
A guess cost estimated from the corpus vocabulary distinguishes these from real credentials.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.guess_cost import MAX_WORD_LENGTH, GuessCostEstimator
from tillhouse.llm.tasks import Columns, map_batches, make_text_udf
from tillhouse.llm.text import ALPHANUMERIC, Words, iter_text_slices

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "credential")

_CREDENTIAL_NAME_PATTERN = r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private)[ _-]?key)"
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)]))"""
# Credential contexts: assignments, prose, command-line flags, URLs and HTTP headers.
_CONTEXT_PATTERNS = (
    rf"""(?:{_CREDENTIAL_NAME_PATTERN}|\bpass|_pass)(?:[_-]\w{{1,20}})?["']?[ \t]*(?::=|=>|[:=])[ \t]*{_CREDENTIAL_VALUE_PATTERN}""",
    rf"{_CREDENTIAL_NAME_PATTERN} (?:is|was):? +{_CREDENTIAL_VALUE_PATTERN}",
    rf"--{_CREDENTIAL_NAME_PATTERN} +{_CREDENTIAL_VALUE_PATTERN}",
    r"://[^\s:/@]*:([^\s/@]+)@",
    r"(?:bearer|authorization: *basic) +([\w+/.~=-]*[\w=])",
)
_ANY_CONTEXT_PATTERN = "(?ai)" + "|".join(_CONTEXT_PATTERNS)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_bits": pa.float64(),
        "match_start": pa.int64(),
    }
)
_WORD_COUNT_SCHEMA = pa.schema({"word": pa.string(), "uses": pa.int64()})
_WORD_COUNT_BATCH_BYTES = 32 << 20


class Span(NamedTuple):
    """The code point range of a detected secret. `guess_bits` is set only for the `credential` kind.

    `match_start` is set only for `SECRET_PATTERNS`. It is the start of the full match: for an assignment, its key name.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None = None
    match_start: int | None = None


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for texts in (
            batch["text"][batch_slice]
            for batch_slice in iter_text_slices(batch["text"], _WORD_COUNT_BATCH_BYTES)
        ):
            word_chunks = [
                Words.of(pc.utf8_lower(texts[row_slice]), ALPHANUMERIC).strings()
                for row_slice in iter_text_slices(texts)
            ]
            words, counts = pa.chunked_array(word_chunks).value_counts().flatten()
            lengths = np.asarray(pc.utf8_length(words))
            is_valid = (
                np.asarray(pc.utf8_is_alpha(words))
                & (lengths >= 3)
                & (lengths <= MAX_WORD_LENGTH)
            )
            yield {"word": words.filter(is_valid), "uses": counts.filter(is_valid)}


def common_words(
    docs: DataFrame, vocab_size: int = 30_000, min_count: int = 5
) -> list[str]:
    """Return the `vocab_size` most frequent lowercased words, breaking ties lexicographically."""
    partial_counts = map_batches(docs.select("text"), _count_words, _WORD_COUNT_SCHEMA)
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    top_words = (
        word_counts.filter(F.col("uses") >= min_count)
        .orderBy(F.desc("uses"), "word")
        .limit(vocab_size)
    )
    return top_words.toArrow()["word"].to_pylist()


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for leftmost non-overlapping matches, prefiltering with Arrow's faster regex engine."""
    has_match = pc.match_substring_regex(
        texts, pattern.replace("(?ai)", "(?i)")
    ).fill_null(False)
    for row_idx in np.flatnonzero(has_match).tolist():
        for match in re.finditer(pattern, texts[row_idx].as_py()):
            yield row_idx, match


class SecretScanner:
    """Detects `SECRET_PATTERNS` matches, and values in credential contexts with a guess cost of at least `min_bits`."""

    def __init__(self, ranked_words: Iterable[str] = (), min_bits: float = 30.0):
        self._cost = GuessCostEstimator(ranked_words)
        self._min_bits = min_bits

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans, sorted by start and then in `SECRET_KINDS` order. Different kinds may overlap."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for row_idx, match in _iter_matches(texts, pattern):
                if len(match[match.lastindex]) >= min_length:
                    spans_by_row[row_idx].append(
                        Span(
                            kind,
                            *match.span(match.lastindex),
                            match_start=match.start(),
                        )
                    )
        for row_idx, match in _iter_matches(texts, _ANY_CONTEXT_PATTERN):
            if (bits := self._cost.bits(match[match.lastindex])) >= self._min_bits:
                spans_by_row[row_idx].append(
                    Span("credential", *match.span(match.lastindex), bits)
                )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def redacted(self, texts: pa.Array, placeholder: str) -> Iterator[str | None]:
        """Yield each text with one placeholder per group of overlapping spans, or None if it has no secrets."""
        for row_idx, spans in enumerate(self.spans(texts)):
            text = texts[row_idx].as_py() if spans else ""
            segments = []
            offset = 0
            for span in spans:
                if span.start >= offset:
                    segments.append(text[offset : span.start])
                offset = max(offset, span.end)
            yield placeholder.join([*segments, text[offset:]]) if spans else None


def _apply_scanner(
    docs: DataFrame,
    scanner: SecretScanner | None,
    func: Callable,
    return_type: pa.DataType,
) -> Column:
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        scanner or SecretScanner(common_words(docs))
    )
    scan_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(list(func(broadcast_scanner.value, texts)), return_type),
        return_type,
    )
    return scan_udf("text")


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add or replace `secrets`: the spans (kind, start, end, guess_bits, match_start) in each row's full `text`.

    If `scanner` is omitted, one is built from the `common_words` of `docs`. Every row is scanned,
    regardless of its other columns. Null and empty texts have no spans.
    """
    return docs.withColumn(
        "secrets",
        _apply_scanner(docs, scanner, SecretScanner.spans, pa.list_(_SPAN_TYPE)),
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Redact the secrets that `find_secrets` detects in `text`, preserving all rows and other values."""
    redacted = _apply_scanner(
        docs,
        scanner,
        lambda task_scanner, texts: task_scanner.redacted(texts, placeholder),
        pa.string(),
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))
