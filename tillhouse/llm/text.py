"""Vectorized word tokenization and hashing over the raw bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables for `bytes.translate` that map word bytes to 1 and delimiters to 0.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Intermediate arrays are about 20x the size of the input text, so texts are processed in small slices.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `max_bytes`. Texts are never split, and an oversized text ends its slice."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(slice_ids)).tolist(), len(texts)]
    ):
        yield slice(start, end)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into an Arrow array with one binary value per run."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Words(NamedTuple):
    """A batch of tokenized texts. Text `i` contains the words from `offsets[i]` to `offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes = NOT_SPACE) -> Words:
        """Tokenize texts into runs of bytes marked in `word_byte_table`. In `data`, a newline follows each text."""
        lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, text_starts = get_bytes_and_offsets(lines)
        is_word_byte = np.frombuffer(b"\0" + data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        first_block = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(lengths.view(np.uint64) * ODD_MULTIPLIER ^ first_block)
        pending_idx = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_idx] - byte_offset
            block = (
                blocks[self.starts[pending_idx] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ block)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_delimiters = to_binary_array(
            np.frombuffer(self.data, np.uint8), boundaries
        )
        return words_and_delimiters.take(np.arange(len(self.starts)) * 2).cast(
            pa.string()
        )
