"""Read and write Parquet tables, each stored in its own directory and optionally partitioned."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import configure
from tillhouse.sources import filesystem
from tillhouse.sources.catalog import build_location_clause
from tillhouse.sources.schemas import TableSpec

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, *, as_stored: bool = False
) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` (a file or directory) with its declared schema.

    Set `as_stored` to infer the schema from the files instead, for jobs that check which columns exist.
    """
    reader = configure(spark).read
    path = filesystem.join(data_dir, f"{spec.name}.parquet")
    return (reader if as_stored else reader.schema(spec.ddl)).parquet(path)


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance `df` so each small partition is written by one task and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table, deleting partitions absent from `df`, and read it back."""
    return _overwrite(df, path, partition_by, "static")


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in `df` and read back the whole table."""
    return _overwrite(df, path, partition_by, "dynamic")


def replace_bucketed(
    df: DataFrame, path: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Overwrite a table, bucketed by `bucket_key`. Repartition `df` to match for one file per bucket.

    The result can be grouped or joined on that key without a shuffle. Other readers see plain
    Parquet. Spark only buckets catalog tables, so an external table is registered temporarily.
    """
    spark = df.sparkSession
    temp_table = f"bucketed_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, bucket_key).option(
        "path", filesystem.get_absolute_uri(spark, path)
    )
    writer.saveAsTable(temp_table, format="parquet", mode="overwrite")
    try:
        stored_df = spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")
    # An empty DataFrame writes no bucket files, so other readers could not infer the schema.
    return stored_df if stored_df.inputFiles() else overwrite_table(df, path)


def read_bucketed(
    spark: SparkSession, path: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by `replace_bucketed`, restoring its bucketing metadata."""
    unbucketed_df = spark.read.parquet(path)
    temp_table = f"bucketed_{uuid.uuid4().hex}"
    if not all(
        re.search(r"_\d{5,}\.[^/]*$", file_path)
        for file_path in unbucketed_df.inputFiles()
    ):
        return unbucketed_df
    bucket_clause = f"CLUSTERED BY ({bucket_key}) INTO {num_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {temp_table} ({unbucketed_df.schema.toDDL()}) USING parquet {bucket_clause} {build_location_clause(spark, path)}"
    )
    try:
        return spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")


def truncate_partitions(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    partitions: Collection[Sequence[int | None]],
) -> None:
    """Truncate the partitions with the given values, which `overwrite_partitions` cannot do."""
    if not partitions:
        return
    temp_view = f"overwritten_{uuid.uuid4().hex}"
    partition_ddl = ", ".join(f"{name} string" for name in partition_by)
    spark.read.schema(f"placeholder int, {partition_ddl}").parquet(path).createTempView(
        temp_view
    )
    try:
        for values in partitions:
            partition_spec = ", ".join(
                f"{name} = '{_NULL_PARTITION if value is None else int(value)}'"
                for name, value in zip(partition_by, values, strict=True)
            )
            spark.sql(
                f"INSERT OVERWRITE {temp_view} PARTITION ({partition_spec}) SELECT 0 WHERE false"
            )
    finally:
        spark.catalog.dropTempView(temp_view)
