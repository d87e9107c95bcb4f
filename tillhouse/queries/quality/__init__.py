"""Data quality checks and failure diagnostics for the source and fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import QualityGateError
from tillhouse.functions.labels import FAIL
from tillhouse.operators.columns import (
    deduplicate_rows,
    cast_money_to_double,
    union_all,
)
from tillhouse.operators.facts import FACT_SOURCES, order_fact
from tillhouse.operators.landing import QUARANTINED
from tillhouse.operators.quality import contracts, gate, reconciliation
from tillhouse.operators.sellers import seller_performance
from tillhouse.operators.tables import ShopTables
from tillhouse.plans import ingest, publish
from tillhouse.plans.lake import FACT, GOLD, Lake
from tillhouse.queries import inputs
from tillhouse.session import run_concurrently
from tillhouse.sources.parquet import read_table
from tillhouse.sources.schemas import SOURCES_WITH_CONTRACTS, ORDERS, SOURCES

_TRANSACTION_TABLES = ("shop_orders", "order_items", "payments")
_AMOUNT_TABLES = ("order_items", "payments")


def _load_tables_with_key_stats(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> ShopTables:
    return inputs.distinct(spark, data_dir, tables).measured(
        map(contracts.leading_key, tables)
    )


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the five quality gate checks and write a JSON report, whether they pass or fail."""
    silver = inputs.load_fact_sources(spark, data_dir, using=_AMOUNT_TABLES)
    path = inputs.get_output_lake(spark, output_dir).report_path
    publish.save_report(gate.evaluate_gate(silver, order_fact(silver)), path)
    return publish.read_report(spark, path)


def gated_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a gated publish before and after merging the change feed, reporting the state of gold after each run."""
    lake = inputs.get_output_lake(spark, output_dir)
    candidates = [
        inputs.load_fact_sources(spark, data_dir, current=current)
        for current in (False, True)
    ]
    return union_all(
        [
            _run_gated_publish(lake, run, tables)
            for run, tables in enumerate(candidates, start=1)
        ]
    )


def _run_gated_publish(lake: Lake, run: int, silver: ShopTables) -> DataFrame:
    report_path = lake.path("reports", f"quality-{run}.json")
    with suppress(QualityGateError):
        publish.publish_fact(lake, silver, report_path)
    gold_row_count, gold_revenue = 0, 0
    if lake.has(GOLD, FACT):
        gold_row_count, gold_revenue = (
            lake.read_fact().agg(F.count("*"), F.sum("payment_value")).first()
        )
    failed_checks = F.sort_array(
        F.collect_list(F.when(F.col("status") == FAIL, F.col("name")))
    )
    fact_row_count = F.when(F.col("name") == "fact_matches_orders", F.col("observed"))
    return publish.read_report(lake.spark, report_path).agg(
        F.lit(run).alias("run_number"),
        F.max("report_status").alias("status"),
        F.array_join(failed_checks, ",").alias("failed_checks"),
        F.max(fact_row_count).cast("long").alias("candidate_rows"),
        F.lit(gold_row_count).cast("long").alias("gold_rows"),
        F.lit(gold_revenue).cast("double").alias("gold_revenue"),
    )


def gate_offending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that violate quality gate checks after merging the change feed."""
    tables = inputs.load_fact_sources(
        spark, data_dir, using=_AMOUNT_TABLES, current=True
    )
    return cast_money_to_double(gate.find_invalid_orders(order_fact(tables)))


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate for each purchase month partition after merging the change feed."""
    tables = inputs.load_fact_sources(
        spark, data_dir, using=_AMOUNT_TABLES, current=True
    )
    return gate.partition_health(tables, order_fact(tables))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw tables, fact table and seller mart to find missing or double-counted revenue."""
    tables = inputs.load_silver_tables(spark, data_dir, (*FACT_SOURCES, "sellers"))
    fact = order_fact(tables)
    seller_mart = seller_performance(tables)
    return cast_money_to_double(
        reconciliation.revenue_reconciliation(tables, fact, seller_mart)
    )


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly discrepancies between payments and order totals (item prices plus freight)."""
    fact = inputs.fact(spark, data_dir, using=_AMOUNT_TABLES)
    return cast_money_to_double(reconciliation.payment_gaps(fact))


def contract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every required column is present and populated."""
    raw_tables = {
        table: read_table(spark, data_dir, SOURCES[table], as_stored=True)
        for table in SOURCES_WITH_CONTRACTS
    }
    return contracts.build_column_report(raw_tables)


def contract_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's primary key is unique and non-null, ignoring exact duplicate rows."""
    return contracts.build_primary_key_report(
        _load_tables_with_key_stats(spark, data_dir, SOURCES_WITH_CONTRACTS)
    )


def contract_allowed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed order statuses and flag those outside the allowed set."""
    return contracts.build_status_report(
        deduplicate_rows(read_table(spark, data_dir, ORDERS))
    )


def order_timeline_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose timestamps are inconsistent with each other or with the order status."""
    return contracts.run_timeline_checks(
        deduplicate_rows(read_table(spark, data_dir, ORDERS))
    )


def duplicate_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicate rows from conflicting versions."""
    keyed_tables = [table for table, spec in SOURCES.items() if spec.key]
    return contracts.find_duplicate_keys(
        _load_tables_with_key_stats(spark, data_dir, keyed_tables)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values (IDs and category names) with no match in the referenced table."""
    return contracts.orphan_keys(inputs.read_raw_tables(spark, data_dir, SOURCES))


def quarantine_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order, item and payment rows as accepted or quarantined, and return the quarantined rows."""
    lake = inputs.get_output_lake(spark, output_dir)
    tables = _load_tables_with_key_stats(spark, data_dir, _TRANSACTION_TABLES)

    def quarantine_invalid_rows(table: str) -> DataFrame:
        checked_rows = ingest.quarantine_rows(
            tables, table, lake.path("screened", table)
        )
        return checked_rows.filter(F.col("verdict") == QUARANTINED).select(
            F.lit(table).alias("table_name"),
            "order_id",
            contracts.key_line_number(SOURCES[table]).alias("line_number"),
            "reasons",
        )

    return union_all(
        run_concurrently(spark, quarantine_invalid_rows, _TRANSACTION_TABLES)
    )
