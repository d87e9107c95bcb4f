import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words
from tillhouse.llm import queries
from tillhouse.llm.language import identify_languages, train_languages

# Synthetic languages. The second is written in two scripts.
ALPHABETS = [("aa", "aeiklmnt"), ("bb", "aoubdgrz"), ("bb", "абвгдеж")]


def synthetic_text(seed: int) -> str:
    return " ".join(random_words(seed, 60, ALPHABETS[seed % 3][1]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, synthetic_text(doc_id), ALPHABETS[doc_id % 3][0])
        for doc_id in range(300)
    ]
    edge_cases = [
        (300, None, "aa"),
        (301, "123", "digits"),
        (302, "unlabelled", None),
        (None, synthetic_text(303), "aa"),
    ]
    return train_languages(
        documents(spark, [*rows, *edge_cases, *edge_cases]), sample_size=80
    )


def test_learns_separate_centroids_per_script(model):
    predictions = model.verdicts(
        pa.array([synthetic_text(seed).upper() for seed in range(900, 960)])
    ).to_pylist()
    assert [prediction["lang_pred"] for prediction in predictions] == [
        "aa",
        "bb",
        "bb",
    ] * 20
    assert all(
        prediction["score"] > 0.65 and not prediction["rejected"]
        for prediction in predictions
    )


def test_rejects_unknown_language(model):
    (prediction,) = model.verdicts(
        pa.array([" ".join(random_words(1, 60, "αβγδεζ"))])
    ).to_pylist()
    assert prediction["rejected"] and prediction["lang_pred"] in ("aa", "bb")


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_records(
        identify_languages(
            documents(spark, [(1, "12 ½ ?! 😀"), *EDGE_CASE_ROWS, (2, "語")]), model
        )
    )
    assert [row["lang_pred"] == "und" for row in predictions] == [True] * 4 + [
        False
    ] * 7
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_score_is_tf_idf_cosine_similarity(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f" {text} "
        ngrams = [
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        ]
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def compute_tf_idf(text: str) -> dict:
        idf = {
            ngram: 1
            + math.log(3 / (1 + sum(ngram in count_ngrams(doc) for doc in train_texts)))
            for ngram in count_ngrams(text)
        }
        weights = {
            ngram: (1 + math.log(count)) * idf[ngram]
            for ngram, count in count_ngrams(text).items()
        }
        return {
            ngram: weight / math.hypot(*weights.values())
            for ngram, weight in weights.items()
        }

    train_texts = ["the cat sat", "der hund saß"]
    model = train_languages(
        documents(spark, [(1, train_texts[0], "en"), (2, train_texts[1], "de")])
    )
    (prediction,) = model.verdicts(pa.array(["That, 1 hat!"])).to_pylist()
    cosine = sum(
        weight * compute_tf_idf(train_texts[0]).get(ngram, 0)
        for ngram, weight in compute_tf_idf("that hat").items()
    )
    assert (prediction["lang_pred"], prediction["score"]) == (
        "en",
        pytest.approx(cosine, rel=1e-5),
    )


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = train_languages(documents(spark, []))
    assert collect_records(identify_languages(documents(spark, []), model)) == []
    assert model.verdicts(pa.array(["words"]))[0]["lang_pred"].as_py() == "und"


def test_identifies_language_of_held_out_documents(spark, data_dirs):
    docs = queries.read(spark, data_dirs["sf0.01"], "documents")
    rows = collect_records(
        queries.document_languages(spark, data_dirs["sf0.01"]).join(docs, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.97
    )
    assert np.mean([row["rejected"] for row in rows if row["held_out"]]) < 0.05
