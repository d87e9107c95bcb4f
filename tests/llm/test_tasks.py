import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tillhouse.llm.tasks import map_batches
from tillhouse.session import overridden

MEGABYTE = 1 << 20


def batch_megabytes(spark, num_docs: int, doc_size_mb: int) -> list[int]:
    def measure_sizes(batches):
        for batch in batches:
            yield {
                "megabytes": [
                    pc.sum(pc.binary_length(batch["text"])).as_py() // MEGABYTE
                ]
            }

    df = spark.range(num_docs, numPartitions=1).select(
        F.rpad(F.col("id"), doc_size_mb * MEGABYTE, "x").alias("text")
    )
    return [
        row.megabytes
        for row in map_batches(
            df, measure_sizes, pa.schema({"megabytes": pa.int64()})
        ).collect()
    ]


def test_long_texts_are_passed_intact_in_small_batches(spark):
    sizes = batch_megabytes(spark, 30, 1)
    assert sum(sizes) == 30 and max(sizes) <= 8
    assert batch_megabytes(spark, 2, 12) == [12, 12]


def test_session_batch_size_is_respected(spark):
    with overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        assert batch_megabytes(spark, 30, 1) == [30]
