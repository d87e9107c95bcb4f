"""Register databases, tables and views in the catalog for SQL clients and BI tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.columns import quoted
from tillhouse.sources import filesystem


def build_location_clause(spark: SparkSession, path: str) -> str:
    escaped_uri = (
        filesystem.get_absolute_uri(spark, path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    return f"LOCATION '{escaped_uri}'"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {build_location_clause(spark, path)}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register a Parquet directory and its partitions as an external table and return the table.

    Replaces an existing external table of the same name. Raises `ValueError` for a managed table,
    because dropping it would delete its data.
    """
    qualified_name = f"{quoted(database)}.{quoted(table)}"
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{database}.{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {qualified_name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {partition_clause} {build_location_clause(spark, path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(qualified_name)
    return spark.table(qualified_name).select(*map(quoted, schema.names))


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view named after its key."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
