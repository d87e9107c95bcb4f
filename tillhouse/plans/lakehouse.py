"""Full builds from CSV exports through the bronze, silver and gold layers.

Each layer is computed from the persisted upstream layer, so raw files are parsed once and an
interrupted build can resume from silver. Parquet has no multi-table transactions, so the run state
is written last to mark the build as complete.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import (
    INGESTED_AT,
    count_rejected_values,
    add_audit_timestamp,
)
from tillhouse.operators.facts import FACT_SOURCES, build_compact_order_fact
from tillhouse.operators.sales import build_compact_daily_kpis, daily_sales_kpis
from tillhouse.operators.segments import customer_rfm
from tillhouse.operators.sellers import seller_performance
from tillhouse.operators.tables import ShopTables
from tillhouse.plans.lake import (
    BRONZE,
    CUSTOMER_MART,
    DAILY_MART,
    FACT,
    GOLD,
    SELLER_MART,
    SILVER,
    Lake,
)
from tillhouse.plans.publish import write_gated_fact
from tillhouse.plans.serving import register_gold
from tillhouse.plans.silver import build_silver, read_silver
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import CsvDelivery
from tillhouse.sources.parquet import overwrite_table
from tillhouse.sources.run_state import record_success
from tillhouse.sources.schemas import SOURCES

GOLD_SOURCES = (*FACT_SOURCES, "sellers")
DEFAULT_DATABASE = "marketplace"


def build_lakehouse(
    spark: SparkSession,
    source: CsvDelivery | str,
    output_dir: str,
    report_path: str | None = None,
    bucketed: bool = True,
) -> Lake:
    """Rebuild bronze, silver and gold from the eight exports.

    Raises `MissingSourcesError` before anything is written, and `QualityGateError` after silver and
    the report are written but before gold is modified. A `bucketed` silver layer avoids most shuffles
    in the gold build, but requires permission to create tables in the session's current database.
    """
    lake = Lake(spark, output_dir)
    run_time = datetime.now(UTC)
    bronze = _load_exports(lake, BRONZE, source, SOURCES, run_time)
    _build_gold(lake, build_silver(lake, bronze, bucketed), report_path, run_time)
    return lake


def rebuild_gold(
    spark: SparkSession, lake_dir: str, report_path: str | None = None
) -> Lake:
    """Rebuild gold from the existing silver layer, overwriting any partial output in gold.

    If a build failed with silver only partially written, rerun the full build instead.
    """
    lake = Lake(spark, lake_dir)
    _build_gold(lake, read_silver(lake, GOLD_SOURCES), report_path, datetime.now(UTC))
    return lake


def _load_exports(
    lake: Lake,
    layer: str,
    source: CsvDelivery | str,
    tables: Collection[str],
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Write the typed exports to a layer with an audit timestamp, and record rejected value counts."""
    exports = CsvDelivery.of(source).load(lake.spark, tables)
    written_tables = lake.replace_all(
        layer,
        {
            table: add_audit_timestamp(df, INGESTED_AT, run_time)
            for table, df in exports.items()
        },
    )
    overwrite_table(count_rejected_values(written_tables), lake.rejects_path)
    return written_tables


def _build_gold(
    lake: Lake, silver: ShopTables, report_path: str | None, run_time: datetime
) -> None:
    fact_df = write_gated_fact(lake, silver, report_path, run_time)
    mart_builders = {
        DAILY_MART: lambda: daily_sales_kpis(fact_df),
        SELLER_MART: lambda: seller_performance(silver),
        CUSTOMER_MART: lambda: customer_rfm(fact_df),
    }
    run_concurrently(
        lake.spark,
        lambda mart: lake.replace(GOLD, mart, mart_builders[mart]()),
        mart_builders,
    )
    record_success(fact_df, lake.state_path)


def build_compact(
    spark: SparkSession,
    source: CsvDelivery | str,
    output_dir: str,
    database: str = DEFAULT_DATABASE,
) -> dict[str, DataFrame]:
    """Build a narrow fact table and daily KPIs from five trusted source exports.

    Skips deduplication and the quality gate. The two gold tables are registered in `database` once
    both are written, and are returned as read from the catalog.
    """
    lake = Lake(spark, output_dir)
    run_time = datetime.now(UTC)
    silver = ShopTables(
        _load_exports(lake, SILVER, source, FACT_SOURCES, run_time)
    ).measured()
    fact_df = lake.replace_fact(build_compact_order_fact(silver), run_time)
    daily_df = lake.replace(GOLD, DAILY_MART, build_compact_daily_kpis(fact_df))
    return register_gold(lake, database, {FACT: fact_df, DAILY_MART: daily_df})
