"""Serve the lake to downstream consumers through catalog tables, SQL, extracts and an inventory."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.operators.facts import FACT_PARTITIONS
from tillhouse.operators.quality.reconciliation import compute_control_totals
from tillhouse.operators.sales import build_kpi_extract
from tillhouse.plans.lake import BRONZE, GOLD, GOLD_TABLES, SILVER, Lake
from tillhouse.sources import filesystem
from tillhouse.sources.catalog import (
    create_database,
    register_temp_views,
    register_table,
)
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.run_state import read_processed_partitions
from tillhouse.sources.schemas import SOURCES


def register_gold(
    lake: Lake, database: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Register existing gold tables and all their partitions. Returns them as read from the catalog."""
    create_database(lake.spark, database, lake.path("catalog"))
    return {
        name: register_table(
            lake.spark,
            database,
            name,
            lake.path(GOLD, name),
            df.schema,
            [column for column in FACT_PARTITIONS if column in df.columns],
        )
        for name, df in tables.items()
    }


def read_latest_partition(spark: SparkSession, table: str) -> DataFrame:
    """Read a registered fact table's latest month, using catalog metadata to avoid a full scan."""
    partition_values = F.str_to_map(F.col("partition"), F.lit("/"), F.lit("="))
    partitions_df = (
        spark.sql("SHOW PARTITIONS IDENTIFIER(:table)", args={"table": table})
        .select(
            *[
                partition_values[name].try_cast("int").alias(name)
                for name in FACT_PARTITIONS
            ]
        )
        .dropna()
    )
    latest_partition = partitions_df.orderBy(*map(F.desc, FACT_PARTITIONS)).first()
    year, month = latest_partition or (None, None)
    return spark.table(table).filter(
        (F.col("purchase_year") == year) & (F.col("purchase_month") == month)
    )


def run_sql(
    spark: SparkSession,
    table_loaders: Mapping[str, Callable[[], DataFrame]],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement against named tables, binding `:name` markers from `parameters`.

    A table's loader is called only if its name appears in the statement or a parameter value.
    """
    parameters = dict(parameters or {})
    tokens = set(
        re.findall(
            r"\w+", " ".join([statement, *map(str, parameters.values())]).lower()
        )
    )
    register_temp_views(
        {
            name: load_table()
            for name, load_table in table_loaders.items()
            if name in tokens
        }
    )
    return spark.sql(statement, args=parameters)


def query_lake(
    lake: Lake, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL statement against the silver and gold tables, loading only those it references."""
    layer_by_table = dict.fromkeys(SOURCES, SILVER) | dict.fromkeys(GOLD_TABLES, GOLD)
    table_loaders = {
        table: partial(lake.read, layer, table)
        for table, layer in layer_by_table.items()
        if lake.has(layer, table)
    }
    return run_sql(lake.spark, table_loaders, statement, parameters)


def export_kpis(daily_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the BI extract, a CSV directory sorted by date, and read it back."""
    extract_df = build_kpi_extract(daily_df)
    write_csv(extract_df, path)
    return read_csv(daily_df.sparkSession, path, extract_df.schema)


def read_existing_tables(lake: Lake, layer: str) -> dict[str, DataFrame]:
    """Read a layer's tables, skipping any that do not exist."""
    expected_tables = GOLD_TABLES if layer == GOLD else SOURCES
    return lake.read_all(
        layer, [table for table in expected_tables if lake.has(layer, table)]
    )


def build_inventory(lake: Lake) -> DataFrame:
    """Return control totals for every existing table and the run state's processed partition count."""
    tables_by_layer = {
        layer: read_existing_tables(lake, layer) for layer in (BRONZE, SILVER, GOLD)
    }
    if filesystem.exists(lake.spark, lake.state_path):
        tables_by_layer["state"] = {
            "processed_partitions": read_processed_partitions(
                lake.spark, lake.state_path
            )
        }
    if not any(tables_by_layer.values()):
        raise FileNotFoundError(f"No tables under {lake.root}")
    return union_all(
        compute_control_totals(layer, tables)
        for layer, tables in tables_by_layer.items()
        if tables
    )
