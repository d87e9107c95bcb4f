"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of the
input tables. Every stage except the last preserves its input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.mixing import apply_mix, plan_mix
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import (
    cycling_weights,
    read,
    sequence_layout,
    fit_toxicity_model,
)
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.sources.workspace import materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a text-only classifier trained on the labelled documents."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Documents with no words are kept. Null doc_ids are dropped, and duplicate doc_ids keep one row.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`, preserving all rows and nulls."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match source weights cycling through 5, 2, 1.

    Rows with no words or a null doc_id are dropped, duplicate doc_ids count once, and a null source sorts last.
    """
    return apply_mix(docs, plan_mix(docs, cycling_weights))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Null text is treated as empty."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
