from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import collect_records
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    random_prose,
    table,
)
from tillhouse.sources.workspace import materialize


def test_each_stage_transforms_edge_case_corpus(spark, tmp_path):
    # The toxic word and the credential are synthetic test data.
    clean = [
        (doc_id, random_prose(doc_id + 200, 100), "en", "cd"[doc_id % 2])
        for doc_id in range(60)
    ]
    toxic = [
        (doc_id, f"{random_prose(doc_id + 200, 50)} grumblewort", "en", "c")
        for doc_id in range(60, 80)
    ]
    duplicates = [(80, clean[0][1], "en", "c"), (81, f"{clean[1][1]} more", "en", "d")]
    with_secret = [
        (82, f"{random_prose(282, 50)} password = hunter2hunter2", "en", "c")
    ]
    docs = documents(
        spark, [*clean, *toxic, *duplicates, *with_secret, *EDGE_CASE_ROWS]
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(
        spark,
        [(doc_id, int(doc_id >= 60)) for doc_id in range(76)],
        "doc_id long, toxic int",
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        outputs[name] = collect_records(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["toxicity"] == Counter(
        row[0] for row in [*clean, *duplicates, *with_secret, *EDGE_CASE_ROWS]
    )
    assert (
        id_counts["near_duplicates"]
        == id_counts["secrets"]
        == Counter([*range(60), 82, *range(9001, 9007)])
    )
    (redacted,) = [
        row for row in outputs["secrets"] if row not in outputs["near_duplicates"]
    ]
    assert redacted["text"].endswith("password = [REDACTED]") and redacted[
        "n_chars"
    ] == len(redacted["text"])
    # The very long text dominates the word count, so every other source is upsampled to the repetition cap.
    assert id_counts["mixing"] == Counter([9004, *[*range(60), 82, 9005, 9006] * 3])
    assert (
        Counter(row["doc_id"] for row in outputs["packing"] if row["piece"] == 0)
        == id_counts["mixing"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], f"{DOCUMENTS_SCHEMA}, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
