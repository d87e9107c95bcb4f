"""Continuous ingestion of landed CSV files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import INGESTED_AT, add_audit_timestamp, union_all
from tillhouse.operators.landing import parse_files
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.schemas import SOURCES
from tillhouse.sources.versions import MicroBatchTable
from tillhouse.streaming.job import StreamJob


class FileIngest(StreamJob):
    """Appends the records of each landed file, exactly once, to its source's table in `bronze`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bronze = {
            name: MicroBatchTable(spark, self.path(f"bronze/{name}"))
            for name in SOURCES
        }

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ingested_at = datetime.now(UTC)

        def append_to_bronze(source: str) -> None:
            records_df = add_audit_timestamp(
                parse_files(batch_df, SOURCES[source]), INGESTED_AT, ingested_at
            )
            self.bronze[source].write(records_df, batch_id)

        with cached(batch_df):
            run_concurrently(self.spark, append_to_bronze, SOURCES)

    def result(self) -> DataFrame:
        """Count the files and records in the bronze tables by source and landing date."""

        def read_file_metadata(source: str) -> DataFrame:
            return (
                self.bronze[source]
                .read()
                .select(
                    F.lit(source).alias("source_name"),
                    F.to_date("landed_at").alias("landing_date"),
                    "file_id",
                )
            )

        return (
            union_all(run_concurrently(self.spark, read_file_metadata, SOURCES))
            .groupBy("source_name", "landing_date")
            .agg(
                F.count_distinct("file_id").alias("files"),
                F.count("*").alias("records"),
            )
        )
