"""Shared helpers for loading query input tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.changes import with_changes_merged
from tillhouse.operators.experiments.exposures import clean_exposures
from tillhouse.operators.facts import FACT_SOURCES, ORDER_CHILD_TABLES, order_fact
from tillhouse.operators.sellers import seller_performance
from tillhouse.operators.tables import ShopTables
from tillhouse.plans.lake import Lake
from tillhouse.sources.parquet import read_table
from tillhouse.sources.schemas import EXPOSURES, LANDED_FILES, ORDER_CHANGES, SOURCES
from tillhouse.sources.workspace import generate_temp_path


def read_raw_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    return {table: read_table(spark, data_dir, SOURCES[table]) for table in tables}


def distinct(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> ShopTables:
    """Load the raw tables with exact duplicates removed."""
    return ShopTables.deduplicated(read_raw_tables(spark, data_dir, tables))


def load_silver_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> ShopTables:
    """Load deduplicated tables and profile their key skew for joins to the orders table."""
    return distinct(spark, data_dir, tables).measured()


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_CHANGES)


def load_fact_sources(
    spark: SparkSession,
    data_dir: str,
    using: Iterable[str] = ORDER_CHILD_TABLES,
    current: bool = False,
) -> ShopTables:
    """Load the fact table's source snapshots, merging the change feed into the orders if `current` is set.

    Spark prunes a child table when a query selects none of its columns. List the required child
    tables in `using` to also skip key skew profiling for the rest.
    """
    feed_tables = (
        {"order_changes": read_change_feed(spark, data_dir)} if current else {}
    )
    tables = distinct(spark, data_dir, FACT_SOURCES).replacing(**feed_tables)
    tables = tables.measured(
        tables.join_keys(["shop_orders", "customers", *using, *feed_tables])
    )
    return with_changes_merged(tables) if current else tables


def fact(
    spark: SparkSession, data_dir: str, using: Iterable[str] = ORDER_CHILD_TABLES
) -> DataFrame:
    return order_fact(load_fact_sources(spark, data_dir, using))


def seller_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_performance(
        load_silver_tables(spark, data_dir, ("order_items", "sellers", "reviews"))
    )


def read_exposure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPOSURES, as_stored=True)


def load_clean_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_exposures(read_exposure_log(spark, data_dir))


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED_FILES)


def get_output_lake(spark: SparkSession, output_dir: str | None = None) -> Lake:
    return Lake(spark, output_dir or generate_temp_path(spark, "lake"))


def generate_database_name() -> str:
    return f"gold_{uuid.uuid4().hex}"
