import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import index_by_key, collect_records
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, random_words, table
from tillhouse.llm import queries
from tillhouse.llm.toxicity import (
    Ftrl,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def synthetic_text(doc_id: int) -> str:
    """Generate text that may contain a fake insult: one word, or a skip-gram of two benign words (gap of 1 or 2)."""
    words = random_words(doc_id, 40)
    if doc_id % 8 == 0:
        words[5] = "grumblewort"
    (
        words[10],
        words[random.Random(doc_id).choice([12, 13]) if doc_id % 8 == 1 else 30],
    ) = ("you", "turnip")
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        *((doc_id, synthetic_text(doc_id)) for doc_id in range(800)),
        *EDGE_CASE_ROWS,
    ]
    edge_case_labels = [
        (9001, 0),
        (9002, 0),
        (9005, 0),
        (9005, 0),
        (9006, None),
        (9003, 7),
        (None, 1),
        (12345, 1),
    ]
    labels = [
        *((doc_id, int(doc_id % 8 < 2)) for doc_id in range(800)),
        *edge_case_labels,
    ]
    return documents(spark, rows), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_model_learns_unigrams_and_skip_grams_with_sparse_weights(model):
    scores = model.scores(
        pa.array([synthetic_text(doc_id) for doc_id in range(1000, 1200)])
    ).to_pylist()
    assert [score >= 0.5 for score in scores] == [
        doc_id % 8 < 2 for doc_id in range(1000, 1200)
    ]
    assert len(model.weights) < 20


def test_model_scores_edge_case_rows_and_flags_single_insult_in_long_text(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} «GRUMBLEWORT»")])
    scored = collect_records(score_toxicity(docs_df, model))
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < row["score"] < 1 for row in scored
    )
    assert [row["doc_id"] for row in scored if row["predicted"]] == [1]
    assert collect_records(drop_toxic(docs_df, model)) == collect_records(docs_df)[:-1]


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained = train_toxicity(*(df.repartition(5) for df in labelled))
    assert (retrained.bias, retrained.weights.tolist()) == (
        model.bias,
        model.weights.tolist(),
    )


@pytest.mark.parametrize("labels", [[], [(9005, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS[4:])
    model = train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(docs_df, model).count() == docs_df.count()
    assert collect_records(score_toxicity(documents(spark, []), model)) == []


def test_ftrl_step_matches_published_update_rule():
    learner = Ftrl(
        np.array([4.0, 1.0]),
        prior=0.0,
        training=TrainingConfig(alpha=0.5, beta=1, l1=1, l2=0),
    )
    batch = np.array([0, 0]), np.array([0, 1]), np.array([1])
    learner.learn(*batch)
    # The gradients are -2 and -0.5. The second stays below the L1 penalty.
    assert learner.weights() == pytest.approx([(2 - 1) / ((1 + 2) / 0.5), 0])
    learner.learn(*batch)
    gradient = 4 * (1 / (1 + math.exp(-4 / 6)) - 1)
    norm = math.hypot(2, gradient)
    assert learner.weights()[0] == pytest.approx(
        (2 - gradient + (norm - 2) / 0.5 / 6 - 1) / ((1 + norm) / 0.5)
    )


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, data_dirs):
    scored_df = queries.toxicity_scores(spark, data_dirs["sf0.1"])
    rows = collect_records(
        scored_df.join(queries.read(spark, data_dirs["sf0.1"], "labels"), "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    pos_preds, neg_preds = (
        [row["predicted"] for row in rows if row["held_out"] and row["toxic"] == y]
        for y in (1, 0)
    )
    assert np.mean(pos_preds) > 0.85 and np.mean(neg_preds) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, data_dirs, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels_df = queries.read(spark, data_dirs["sf0.001"], "labels")
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, data_dirs["sf0.001"], "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_df, actual_df = (
        queries.toxicity_scores(spark, path)
        for path in (data_dirs["sf0.001"], str(tmp_path))
    )
    assert index_by_key(expected_df, "doc_id") == index_by_key(actual_df, "doc_id")
