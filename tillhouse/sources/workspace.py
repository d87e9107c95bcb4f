"""Working folders in the storage that the whole cluster shares (`spark.checkpoint.dir`)."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import filesystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique temporary path scoped to this Spark application."""
    app_dir = f"tillhouse-{spark.sparkContext.applicationId}"
    return filesystem.join(
        get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, so it is computed only once.

    This truncates lineage and tolerates executor loss. Unlike `checkpoint()`, the result is columnar
    and has accurate size statistics, which enables column pruning and join strategy selection.
    """
    spark = df.sparkSession
    path = generate_temp_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
