"""Score toxicity with FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

Features are binary, without length normalisation, because a single insult makes even a long text
toxic. Hashes are 64-bit: a text has thousands of features, so shorter hashes would often collide
with an insult's. L1 regularisation makes the weights sparse enough to store in a sorted array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Columns, map_batches, make_text_udf
from tillhouse.llm.text import (
    ALPHANUMERIC,
    ODD_MULTIPLIER,
    Words,
    mix64,
    offsets_to_run_ids,
    mark_run_starts,
    iter_text_slices,
)
from tillhouse.sources.workspace import materialize

# Non-ASCII punctuation, symbols and emoji, treated as word separators.
_SYMBOL_PATTERN = (
    r"[\x{80}-\x{bf}\x{2000}-\x{2bff}\x{3000}-\x{303f}\x{fe0f}\x{1f000}-\x{1faff}]"
)
_STEM_BYTES = (5, 7)
_MAX_SKIP = 2
_FILTER_BITS = 22

_FEATURES_SCHEMA = pa.schema({"feature": pa.int64(), "toxic": pa.int64()})
_COUNTS_SCHEMA = pa.schema(
    {"feature": pa.int64(), "toxic": pa.int64(), "clean": pa.int64()}
)
_WEIGHTS_SCHEMA = pa.schema({"weight": pa.float64()})


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    At most `max_examples` labelled documents are sampled by a hash of their id. Candidates are the
    `max_candidates` features with the highest document frequency in toxic examples. Up to
    `max_features` are selected whose G statistic against the label reaches `min_evidence` (p < 0.005).
    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    max_examples: int = 50_000
    max_candidates: int = 1 << 19
    max_features: int = 1 << 16
    min_evidence: float = 7.88
    epochs: int = 4
    batch_size: int = 8
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature hashes, text indices) for words, stems, bigrams and skip-grams."""
    words = Words.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, _SYMBOL_PATTERN, " ")),
        ALPHANUMERIC,
    )
    hashes = words.hashes()
    text_idx = offsets_to_run_ids(words.offsets)
    yield hashes, text_idx
    for size in _STEM_BYTES:
        word_idx = np.flatnonzero(words.ends - words.starts >= size)
        yield ~words._replace(
            starts=words.starts[word_idx], ends=words.starts[word_idx] + size
        ).hashes(), text_idx[word_idx]
    for step in range(1, _MAX_SKIP + 2):
        same_text = text_idx[:-step] == text_idx[step:]
        pair_hashes = mix64(
            hashes[:-step] * ODD_MULTIPLIER + hashes[step:] + np.uint64(step > 1)
        )
        yield pair_hashes[same_text], text_idx[step:][same_text]


class FeatureIndex:
    """An index of sorted feature hashes, with a hash-prefix filter that rejects most non-members."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[features >> (64 - _FILTER_BITS)] = True

    def __reduce__(self):
        return FeatureIndex, (self.features,)

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature index) matches as two arrays, sorted by text index."""
        matches = []
        for hashes, text_idx in _extract_features(texts):
            hashes = hashes.view(np.int64)
            candidate_idx = np.flatnonzero(
                self._possible[hashes >> (64 - _FILTER_BITS)]
            )
            feature_idx = np.searchsorted(self.features[:-1], hashes[candidate_idx])
            is_match = self.features[feature_idx] == hashes[candidate_idx]
            matches.append(
                text_idx[candidate_idx[is_match]] << 32 | feature_idx[is_match]
            )
        pairs = np.sort(np.concatenate(matches))
        return np.divmod(pairs[mark_run_starts(pairs)], 1 << 32)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model that stores non-zero weights by feature hash."""

    features: FeatureIndex
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = self.features.present(texts)
        return pa.array(
            _sigmoid(
                self.bias + np.bincount(text_idx, self.weights[feature_idx], len(texts))
            )
        )

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: broadcast_model.value.scores(texts), pa.float64()
        )(text)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` labelled documents, deduplicated by text to avoid inflating significance."""
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return materialize(
        labelled.groupBy("text").agg((F.max("toxic") == 1).alias("toxic")), "examples"
    )


def _count_all_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            hashes, text_idx = map(
                np.concatenate, zip(*_extract_features(batch["text"][text_slice]))
            )
            # Add the text index to the hash to deduplicate features within each text.
            _, unique_idx = np.unique(
                hashes + text_idx.view(np.uint64), return_index=True
            )
            features, counts = np.unique(
                hashes[unique_idx].view(np.int64), return_counts=True
            )
            yield {"feature": features, "toxic": counts}


def _count_candidate_features(
    vocab: FeatureIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros((2, len(vocab.features)), np.int64)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            text_idx, feature_idx = vocab.present(batch["text"][text_slice])
            np.add.at(
                counts,
                (
                    np.asarray(batch["toxic"][text_slice]).astype(int)[text_idx],
                    feature_idx,
                ),
                1,
            )
    seen = counts.any(axis=0)
    yield {
        "feature": vocab.features[seen],
        "clean": counts[0, seen],
        "toxic": counts[1, seen],
    }


def _select_features(
    examples: DataFrame, toxic_share: float, training: TrainingConfig
) -> tuple[FeatureIndex, np.ndarray]:
    """Select features associated with either label, using absolute log-count ratios as feature values."""
    toxic_counts = map_batches(
        examples.filter("toxic").select("text"), _count_all_features, _FEATURES_SCHEMA
    )
    frequent_features = (
        toxic_counts.groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"))
        .filter("toxic > 1")
    )
    candidates = (
        frequent_features.orderBy(F.desc("toxic"), "feature")
        .limit(training.max_candidates)
        .toArrow()
    )
    vocab = FeatureIndex(np.sort(candidates["feature"].to_numpy()))

    counts = map_batches(
        examples, partial(_count_candidate_features, vocab), _COUNTS_SCHEMA
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / ((toxic + clean) * share))
        ).otherwise(0)
        for observed, share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    log_ratio = F.log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1))
    stats = counts.groupBy("feature").agg(
        g_statistic.alias("evidence"), F.abs(log_ratio).alias("value")
    )
    significant = stats.filter(F.col("evidence") >= training.min_evidence).orderBy(
        F.desc("evidence"), "feature"
    )
    selected = significant.limit(training.max_features).toArrow().sort_by("feature")
    return FeatureIndex(selected["feature"].to_numpy()), selected["value"].to_numpy()


class Ftrl:
    """Online logistic regression using FTRL-proximal (McMahan et al., 2013)."""

    def __init__(self, values: np.ndarray, prior: float, training: TrainingConfig):
        self.values = values
        self.prior = prior
        self.training = training
        self.pull = np.zeros(len(values))
        self.squares = np.zeros(len(values))

    def weights(self, feature_idx: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, config = self.pull[feature_idx], self.training
        denominator = (
            config.beta + np.sqrt(self.squares[feature_idx])
        ) / config.alpha + config.l2
        return -np.sign(z) * np.maximum(np.abs(z) - config.l1, 0) / denominator

    def learn(
        self, example_idx: np.ndarray, feature_idx: np.ndarray, labels: np.ndarray
    ) -> None:
        """Run one update on a mini-batch given as sparse (example index, feature index) pairs."""
        active_idx, inverse_idx = np.unique(feature_idx, return_inverse=True)
        weights = self.weights(active_idx)
        values = self.values[feature_idx]
        margins = self.prior + np.bincount(
            example_idx, weights[inverse_idx] * values, len(labels)
        )
        gradients = (_sigmoid(margins) - labels)[example_idx] * values
        squared_grad_sums = self.squares[active_idx] + np.bincount(
            inverse_idx, gradients**2
        )
        sigma = (
            np.sqrt(squared_grad_sums) - np.sqrt(self.squares[active_idx])
        ) / self.training.alpha
        self.pull[active_idx] += np.bincount(inverse_idx, gradients) - sigma * weights
        self.squares[active_idx] = squared_grad_sums

    def fit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            offsets = batch["columns"].offsets.to_numpy()
            feature_idx = batch["columns"].values.to_numpy()
            labels = np.asarray(batch["toxic"])
            size = self.training.batch_size
            for start in range(0, len(batch), size):
                row_offsets = offsets[start : start + size + 1]
                self.learn(
                    offsets_to_run_ids(row_offsets),
                    feature_idx[row_offsets[0] : row_offsets[-1]],
                    labels[start : start + size],
                )
        yield {"weight": self.weights() * self.values}


def _encode_feature_indices(vocab: FeatureIndex, texts: pa.Array) -> pa.Array:
    text_idx, feature_idx = vocab.present(texts)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), feature_idx
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the `text` of `docs` whose doc_id has `toxic` 0 or 1 in `labels`.

    Feature counting and selection are distributed. The bounded sample, encoded as a few indices per
    example, then streams through a single training task in hash order for reproducibility. Other
    label values are ignored and conflicting labels count as toxic. With no training examples, the
    model predicts every text as non-toxic.
    """
    examples = _sample_examples(docs, labels, training.max_examples)
    toxic_count, total = examples.agg(F.count_if("toxic"), F.count("*")).first()
    toxic_share = (toxic_count + 0.1) / (total + 1)
    prior = float(np.log(toxic_share / (1 - toxic_share)))
    vocab, values = _select_features(examples, toxic_share, training)

    # Append the bias term to every example as the last feature index.
    encode_udf = make_text_udf(
        docs.sparkSession, partial(_encode_feature_indices, vocab), pa.list_(pa.int32())
    )
    encoded = examples.select(
        F.array_append(encode_udf("text"), len(values)).alias("columns"),
        "toxic",
        F.xxhash64("text").alias("draw"),
    )
    epoch_examples = encoded.repartition(1).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(training.epochs)))
    )
    shuffled = epoch_examples.sortWithinPartitions("epoch", F.xxhash64("draw", "epoch"))
    learner = Ftrl(np.append(values, 1.0), prior, training)
    weights = (
        map_batches(shuffled, learner.fit, _WEIGHTS_SCHEMA)
        .toArrow()["weight"]
        .to_numpy()
        if total
        else np.zeros(1)
    )
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        FeatureIndex(vocab.features[nonzero_idx]),
        weights[nonzero_idx],
        prior + weights[-1],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (toxicity probability of the full `text`) and `predicted` (1 if score >= 0.5).

    Each row is scored independently, ignoring its other columns. Null and empty texts are scored
    as having no features.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession, "text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs.filter(model.score(docs.sparkSession, "text") < 0.5)
