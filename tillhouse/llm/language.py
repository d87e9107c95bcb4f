"""Nearest-centroid language identification with multiple TF-IDF centroids per language and outlier rejection."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.llm.frames import top_n_per_key
from tillhouse.llm.tasks import Columns, map_batches, map_groups, make_text_udf
from tillhouse.llm.text import (
    get_bytes_and_offsets,
    counts_to_offsets,
    mark_run_starts,
    iter_text_slices,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_HASH_BITS = 16
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_MAX_NGRAM_ORDER = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_CENTROID = 20
_K_MEANS_ITERATIONS = 8

_NGRAM_COUNT_SCHEMA = pa.schema({"gram": pa.int64(), "texts": pa.int64()})
_CENTROID_SCHEMA = pa.schema(
    {"number": pa.int64(), "centroid": pa.binary(), "radius": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

# The hashed n-grams of a text and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    letters = np.flatnonzero(np.char.isalpha(code_points.view("<U1")))
    table = np.zeros_like(code_points)
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams, their counts, and per-text offsets into both arrays.

    Runs of non-letters collapse into a single separator. A text without letters has no n-grams.
    """
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    letters = _build_letter_table().take(
        np.frombuffer(
            get_bytes_and_offsets(padded)[0].decode().encode("utf-32-le"), "<u4"
        )
    )
    text_starts = counts_to_offsets(np.asarray(pc.utf8_length(padded)))[:-1]
    keep_mask = np.append(True, (letters[1:] | letters[:-1]) != 0)
    keep_mask[text_starts] = True
    text_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _NGRAM_HASH_BITS,
        np.add.reduceat(keep_mask, text_starts),
    )
    letters = letters[keep_mask]

    keys = []
    rolling_hash = np.ones(len(letters) + 1, np.uint32)
    for lag in range(min(_MAX_NGRAM_ORDER, len(letters))):
        rolling_hash = (
            rolling_hash[:-1] ^ (rolling_hash[:-1] >> 15) ^ letters[lag:]
        ) * _HASH_MULTIPLIER
        is_valid = text_keys[lag:] == text_keys[:-lag] if lag else letters != 0
        keys.append(
            (text_keys[lag:] | rolling_hash >> (32 - _NGRAM_HASH_BITS))[is_valid]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(mark_run_starts(keys))
    offsets = np.searchsorted(
        keys[run_starts] >> _NGRAM_HASH_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return (
        keys[run_starts] & (_NGRAM_BUCKETS - 1),
        np.diff(run_starts, append=len(keys)),
        offsets,
    )


def _iter_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    """Yield an L2-normalized TF-IDF vector for each text, using sublinear term frequency."""
    for text_slice in iter_text_slices(texts):
        ngrams, counts, offsets = _count_ngrams(texts[text_slice])
        weights = (1 + np.log(counts.astype(np.float32))) * idf.take(ngrams)
        for start, end in pairwise(offsets.tolist()):
            text_weights = weights[start:end]
            yield ngrams[start:end], text_weights / np.sqrt(text_weights @ text_weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector[1] @ centroids.take(vector[0], axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized centroids, one per column, each with a language label and a rejection radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def verdict(self, vector: SparseVector) -> tuple[str, float, bool]:
        if not len(vector[0]) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = _cosine_similarities(vector, self.centroids)
        nearest = similarities.argmax()
        similarity = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], similarity, 1 - similarity > self.radii[nearest]

    def verdicts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.verdict(vector) for vector in _iter_tfidf_vectors(texts, self.idf)],
            _PREDICTION_TYPE,
        )


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(_NGRAM_BUCKETS, np.int64)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            counts += np.bincount(
                _count_ngrams(batch["text"][text_slice])[0], minlength=_NGRAM_BUCKETS
            )
    yield {"gram": np.flatnonzero(counts), "texts": counts[counts > 0]}


def _spherical_k_means(
    vectors: list[SparseVector], n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized centroids as columns, and each vector's cosine distance to its nearest centroid."""
    labels = np.arange(len(vectors)) % n_clusters
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros((n_clusters, _NGRAM_BUCKETS), np.float32)
        for label, (ngrams, weights) in zip(labels, vectors):
            sums[label, ngrams] += weights
        sums = sums[np.unique(labels)]
        centroids = np.ascontiguousarray(
            (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T
        )
        similarities = np.array(
            [_cosine_similarities(vector, centroids) for vector in vectors]
        )
        labels = similarities.argmax(axis=1)
    return centroids, 1 - similarities.max(axis=1)


def _fit_language_centroids(
    idf: np.ndarray, max_centroids: int, sample: pa.RecordBatch
) -> Columns:
    vectors = [
        vector
        for vector in _iter_tfidf_vectors(sample.sort_by("rank")["text"], idf)
        if len(vector[0])
    ]
    centroids, radius = np.zeros((_NGRAM_BUCKETS, 0)), 0.0
    if vectors:
        n_clusters = min(max_centroids, max(1, len(vectors) // _TEXTS_PER_CENTROID))
        centroids, distances = _spherical_k_means(vectors, n_clusters)
        # Add a margin because centroids are closer to their training texts than to unseen ones.
        radius = 1 - 0.8 * (1 - np.quantile(distances, 0.99))
    return {
        "number": np.full(centroids.shape[1], sample["number"][0].as_py()),
        "centroid": np.array([centroid.tobytes() for centroid in centroids.T], object),
        "radius": np.full(centroids.shape[1], radius, float),
    }


def train_languages(
    docs_df: DataFrame, centroids_per_language: int = 4, sample_size: int = 1000
) -> LanguageModel:
    """Train a language classifier on the `text` of rows labelled with a `lang`.

    Document frequencies of character 1- to 3-grams are computed over all labelled rows. Each language
    is then clustered in its own task, on at most `sample_size` texts sampled by a hash of doc_id.
    Languages whose sample contains no letters are skipped.
    """
    spark = docs_df.sparkSession
    sample_key = F.xxhash64("doc_id") / 2.0**64
    labelled_df = docs_df.select("lang", "text", sample_key.alias("draw")).dropna()
    lang_stats = labelled_df.groupBy("lang").agg(
        F.count("*").alias("texts"), F.min("draw").alias("lowest")
    )
    lang_stats = sorted(lang_stats.limit(MAX_LANGUAGES + 1).collect())
    if len(lang_stats) > MAX_LANGUAGES:
        raise DataError(f"There are over {MAX_LANGUAGES} values of lang")

    ngram_counts = (
        map_batches(
            labelled_df.select("text"), _count_document_frequencies, _NGRAM_COUNT_SCHEMA
        )
        .groupBy("gram")
        .sum("texts")
        .toArrow()
    )
    doc_frequencies = np.bincount(
        ngram_counts[0].to_numpy(), ngram_counts[1].to_numpy(), _NGRAM_BUCKETS
    )
    idf = (
        1 + np.log((1 + sum(row.texts for row in lang_stats)) / (1 + doc_frequencies))
    ).astype(np.float32)

    # Pre-filter with a per-language cutoff so only about twice the sample size is shuffled.
    cutoffs = pa.table(
        {
            "lang": pa.array([row.lang for row in lang_stats], pa.string()),
            "number": np.arange(len(lang_stats)),
            "cutoff": np.array(
                [row.lowest + 2 * sample_size / row.texts for row in lang_stats], float
            ),
        }
    )
    candidates_df = labelled_df.join(
        F.broadcast(spark.createDataFrame(cutoffs)), "lang"
    ).filter("draw <= cutoff")
    sample_df = top_n_per_key(
        candidates_df, "number", ["draw", "text"], sample_size
    ).select("number", "rank", "text")
    centroids_df = map_groups(
        sample_df,
        ["number"],
        partial(_fit_language_centroids, idf, centroids_per_language),
        _CENTROID_SCHEMA,
    )
    centroid_rows = sorted(centroids_df.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, _NGRAM_BUCKETS)
    languages = [lang_stats[row.number].lang for row in centroid_rows]
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.T),
        languages,
        [row.radius for row in centroid_rows],
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `rejected`, based only on each row's full `text`.

    `lang_pred` is the nearest centroid's language (ties broken alphabetically) and `score` is the
    cosine similarity to it. `rejected` flags texts outside that language's radius, such as gibberish
    or unknown languages. Null texts and texts without letters are labelled `und`, scored 0 and
    rejected, as is every text if the model has no centroids.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    prediction = make_text_udf(
        docs_df.sparkSession,
        lambda texts: broadcast_model.value.verdicts(texts),
        _PREDICTION_TYPE,
    )("text")
    return docs_df.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )
