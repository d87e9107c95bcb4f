"""Check that results are unchanged when adaptive query execution (AQE) replans joins, as it does on large inputs."""

import pytest

from tests.comparison import assert_same_records, collect_records
from tillhouse.llm import queries
from tillhouse.session import overridden

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


@pytest.fixture(scope="module")
def scattered(spark, data_dirs, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("scattered")
    for name in ("documents", "embeddings"):
        queries.read(spark, data_dirs["sf0.01"], name).repartition(5).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.packed_documents,
        queries.near_duplicate_documents,
        queries.documents_without_repeats,
        queries.document_languages,
        queries.nearest_embeddings,
        queries.nearest_sign_codes,
    ],
)
def test_results_are_independent_of_query_plan_and_batch_size(
    spark, data_dirs, scattered, query
):
    with overridden(spark, LARGE_INPUT_CONF):
        replanned = collect_records(query(spark, scattered))
    assert_same_records(replanned, collect_records(query(spark, data_dirs["sf0.01"])))
