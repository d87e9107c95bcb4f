"""Shared support for streaming jobs: reading sources, checkpointing and starting queries."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import configure, overridden
from tillhouse.sources import filesystem
from tillhouse.sources.schemas import TableSpec

ALLOWED_LATENESS_HOURS = 24

# State holds one row per ID, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, spec: TableSpec, **options: str | int
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema.

    `options`, such as `maxFilesPerTrigger`, are passed to Spark's file source. The jobs also accept
    any other streaming DataFrame with the same columns.
    """
    return configure(spark).readStream.schema(spec.ddl).options(**options).parquet(path)


def is_late_arrival(event_time_col: str, arrival_time_col: str) -> Column:
    """Flag late rows by their event and arrival times. Unlike a watermark, this is deterministic on replay."""
    allowed_lateness = F.make_dt_interval(hours=F.lit(ALLOWED_LATENESS_HOURS))
    return F.col(arrival_time_col) > F.col(event_time_col) + allowed_lateness


def current_batch_time() -> Column:
    """Return the timestamp that identifies the current micro-batch, in epoch milliseconds.

    Spark checkpoints it, so a replayed batch gets the same value.
    """
    return F.unix_millis(F.current_timestamp())


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, however late duplicates arrive.

    Unlike `dropDuplicates`, this uses partial aggregation before the shuffle, so a heavily duplicated
    row reaches the state store as one row per task. Requires the update output mode.
    """
    grouped = stream_df.withColumn("_batch", current_batch_time()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for a streaming job that keeps its output tables and checkpoint under one directory.

    On restart, Spark replays the unfinished batch with the same ID. `apply_batch` reads the tables
    as they were before that batch and writes under its ID, so no row is lost or double-counted.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def path(self, name: str) -> str:
        return filesystem.join(self.folder, name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones, that precede `apply_batch`."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the latest processed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Runs a micro-batch every `trigger_interval` if set; otherwise processes all available data and stops.
        """
        trigger_options = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("progress"))
            .trigger(**trigger_options)
            .foreachBatch(self._apply_adaptively)
        )
        with overridden(stream_df.sparkSession, _STATE_STORE_SETTINGS):
            return writer.start()

    def _apply_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for streaming queries, but joins within a batch need it to handle skew.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.apply_batch(batch_df, batch_id)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()
