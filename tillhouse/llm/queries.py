"""Predefined jobs, each applying one operator to a full table in a directory of `<table>.parquet` files."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import neighbours
from tillhouse.llm.hamming_search import nearest_codes, sign_code
from tillhouse.llm.language import identify_languages, train_languages
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.packing import pack_pieces, tokenize_into_pieces
from tillhouse.llm.quotas import Source
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.secret_scan import SECRET_KINDS, SECRET_PATTERNS, find_secrets
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillhouse.session import configure
from tillhouse.sources import filesystem

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_NAME = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(filesystem.join(data_dir, f"{table}.parquet"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    train_labels = read(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return train_toxicity(read(spark, data_dir, "documents"), train_labels)


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle((5, 2, 1))))


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the layout."""
    return sequence_layout(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours of every 50th embedding by cosine similarity."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), 5
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance between sign codes."""
    codes = read(spark, data_dir, "embeddings").select(
        "vec_id", sign_code("embedding").alias("code")
    )
    return nearest_codes(codes, codes.filter(F.col("vec_id") % 20 == 0), 10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the fixed-pattern matches.

    Spans from `SECRET_PATTERNS` cover the full match, so an assignment starts at its key name.
    """

    def to_match_span(span: Column) -> Column:
        """Expand a span to its full match. The struct's field order determines the sort order."""
        start = F.coalesce(span.match_start, span.start)
        rank = F.array_position(F.lit(list(SECRET_KINDS)), span.kind)
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            span.kind.alias("kind"),
            span.end.alias("end"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    findings = find_secrets(read(spark, data_dir, "documents"))
    return findings.withColumn(
        "secrets", F.sort_array(F.transform("secrets", to_match_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), threshold=0.85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, train_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 5, 2, 1."""
    mix = plan_mix(read(spark, data_dir, "documents"), cycling_weights)
    # Safe to broadcast: each pattern has one source here, and `plan_mix` limits the number of patterns.
    join_condition = F.get("sources", 0).eqNullSafe(F.col("source"))
    return mix.documents.join(F.broadcast(mix.sources), join_condition).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across all documents, keeping the first occurrence."""
    return remove_repeated_spans(read(spark, data_dir, "documents"))
