"""Storage layout and table access for the lakehouse layers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import TRANSFORMED_AT, add_audit_timestamp
from tillhouse.operators.facts import FACT_PARTITIONS
from tillhouse.session import configure, run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.parquet import rebalance_for_write, overwrite_table
from tillhouse.sources.schemas import ORDER_FACT

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

FACT = ORDER_FACT.name
DAILY_MART = "daily_sales_kpis"
SELLER_MART = "seller_performance"
CUSTOMER_MART = "customer_rfm"
EXPERIMENT = "experiment_results"
GOLD_TABLES = (FACT, DAILY_MART, SELLER_MART, CUSTOMER_MART)


@dataclass(frozen=True)
class Lake:
    """A directory containing Parquet tables at `<layer>/<table>` and the latest run state.

    Bronze holds every source row, typed and with an audit timestamp. Silver is bronze with exact
    duplicates removed. Gold holds the order fact table and the marts.
    """

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def path(self, *parts: str) -> str:
        return filesystem.join(self.root, *parts)

    @property
    def state_path(self) -> str:
        return self.path("state", "last_success.json")

    @property
    def report_path(self) -> str:
        """Default path of the data quality report."""
        return self.path("reports", "quality.json")

    @property
    def rejects_path(self) -> str:
        """Path of the report counting values that failed type casting, by source and column."""
        return self.path("reports", "rejected_values")

    @property
    def experiment_dir(self) -> str:
        return self.path(GOLD, EXPERIMENT)

    def has(self, layer: str, table: str) -> bool:
        return filesystem.exists(self.spark, self.path(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def read_fact(self) -> DataFrame:
        """Read the full gold fact table with its declared schema, so it loads even with no partitions."""
        return self.spark.read.schema(ORDER_FACT.ddl).parquet(self.path(GOLD, FACT))

    def read_all(self, layer: str, tables: Collection[str]) -> dict[str, DataFrame]:
        dfs = run_concurrently(
            self.spark, lambda table: self.read(layer, table), tables
        )
        return dict(zip(tables, dfs))

    def replace(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, self.path(layer, table))

    def restate(
        self, layer: str, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to a table, write the result to a staging path, and move it into place.

        The previous version stays readable during the write and is then archived under `superseded`.
        If a run is interrupted between the two moves, the next run completes the swap.
        """
        path = self.path(layer, table)
        staging_path = self.path("drafts", layer, table)
        if not self.has(layer, table) and filesystem.exists(self.spark, staging_path):
            filesystem.move(self.spark, staging_path, path)
        overwrite_table(transform(self.read(layer, table)), staging_path)
        filesystem.move(
            self.spark, path, self.path("superseded", layer, table, uuid.uuid4().hex)
        )
        filesystem.move(self.spark, staging_path, path)

    def replace_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        written_dfs = run_concurrently(
            self.spark, lambda table: self.replace(layer, table, tables[table]), tables
        )
        return dict(zip(tables, written_dfs))

    def replace_fact(
        self, fact_df: DataFrame, run_time: datetime | None = None
    ) -> DataFrame:
        """Overwrite the gold fact table, with an audit timestamp, partitioned by purchase year and month."""
        timestamped_df = add_audit_timestamp(
            rebalance_for_write(fact_df, FACT_PARTITIONS), TRANSFORMED_AT, run_time
        )
        return overwrite_table(timestamped_df, self.path(GOLD, FACT), FACT_PARTITIONS)
