"""Tokenize texts in bulk, encoding each distinct word only once per batch."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tillhouse.llm.text import to_binary_array, get_bytes_and_offsets, iter_text_slices

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BATCH_BYTES = 32 << 20

# The byte-level BPE pre-tokenization pattern, with NUL added as an end-of-text separator.
_PRETOKENIZE_PATTERN = r"\x00|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s+(?![^\s\x00])|\s+"
# Fall back to the original tokenizer for fragments that are very long, or contain NUL or a character
# that regex engines may classify differently depending on their Unicode version.
_UNCOMMON_CHAR_PATTERN = r"[^\x01-\x{5ff}\x{1e00}-\x{206f}\x{3000}-\x{30ff}\x{4e00}-\x{9fa5}\x{ac00}-\x{d7a3}]"
_LONG_FRAGMENT_THRESHOLD = 2048
_ASCII_LETTER = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks. Return None unless this is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        return None
    # Printable bytes map to their own code points; the rest map to code points starting at 256.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(code_point): byte
        for code_point, byte in enumerate(sorted({*range(256)} - {*printable}), 256)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if char_to_byte.keys() - vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }


class BulkTokenizer:
    """A faster, exact equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`.

    Byte-level BPE never merges across word boundaries, so texts are split into fragments at word
    ends and deduplicated per batch. Most fragments are encoded with tiktoken's faster
    implementation of the same merges. Other tokenizer types fall back to encoding each text.
    """

    def __init__(self, tokenizer_json: str, special_tokens_as_text: bool):
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._added = [token["content"] for token in config["added_tokens"]]
        ranks = _extract_merge_ranks(config)
        self._merges = ranks and tiktoken.Encoding(
            "fragments",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flattened token ids and per-text offsets for consecutive slices of `texts`."""
        texts = texts.fill_null("")
        for batch in iter_text_slices(texts, _BATCH_BYTES):
            text_chunks = [
                texts[batch][text_slice]
                for text_slice in iter_text_slices(texts[batch])
            ]
            if not self._merges:
                for ids in map(self._encode_each, text_chunks):
                    yield ids.values.to_numpy(), ids.offsets.to_numpy()
                continue
            fragments, offsets_by_chunk = zip(*map(self._cut, text_chunks))
            dict_encoded = pa.chunked_array(fragments).dictionary_encode()
            ids_by_fragment = self._encode_fragments(dict_encoded.chunks[-1].dictionary)
            for chunk, text_offsets in zip(
                dict_encoded.chunks, offsets_by_chunk, strict=True
            ):
                ids = ids_by_fragment.take(chunk.indices)
                yield ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the texts' fragments (plus a trailing empty one) and each text's first fragment index."""
        data, offsets = get_bytes_and_offsets(texts)
        raw = np.frombuffer(data, np.uint8)
        is_letter = np.frombuffer(data.translate(_ASCII_LETTER), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (raw[1:] < 128)
        # Also split at a space after a two-byte character at or above U+00C0; none of these is whitespace.
        is_boundary[2:-1] |= (raw[2:] == 32) & (raw[:-2] >= 0xC3)
        for token in self._added:
            for match in re.finditer(re.escape(token.encode()), data):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(raw, np.append(boundaries, len(data))).view(
            pa.string()
        ), np.searchsorted(boundaries, offsets)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _encode_together(self, fragments: pa.Array) -> pa.ListArray:
        joined, _ = get_bytes_and_offsets(
            pc.binary_join_element_wise(fragments, "", "\0")
        )
        ids = self._merges.encode_to_numpy(joined.decode(), disallowed_special=())
        is_separator = ids == self._merges.encode_single_token(b"\0")
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(fragments))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), ids[~is_separator], _TOKEN_IDS_TYPE
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        fallback = pc.match_substring_regex(
            fragments, "|".join([_UNCOMMON_CHAR_PATTERN, *map(re.escape, self._added)])
        )
        fallback = np.asarray(fallback) | (
            np.asarray(pc.binary_length(fragments)) > _LONG_FRAGMENT_THRESHOLD
        )
        groups = (
            (self._encode_together, fragments.filter(~fallback)),
            (self._encode_each, fragments.filter(fallback)),
        )
        ids = pa.concat_arrays(
            [
                encode(subset[text_slice])
                for encode, subset in groups
                for text_slice in iter_text_slices(subset)
            ]
        )
        reorder_indices = (
            np.where(
                fallback, np.sum(~fallback) + np.cumsum(fallback), np.cumsum(~fallback)
            )
            - 1
        )
        return ids.take(reorder_indices)


@lru_cache(maxsize=1)
def bulk_tokenizer(
    tokenizer_json: str, special_tokens_as_text: bool = False
) -> BulkTokenizer:
    """Build a tokenizer from a `tokenizers` JSON string, cached per Python worker."""
    return BulkTokenizer(tokenizer_json, special_tokens_as_text)
