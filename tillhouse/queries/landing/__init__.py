"""Ingest and monitor the CSV files delivered by affiliate shops."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import landing
from tillhouse.operators.columns import cast_money_to_double, union_all
from tillhouse.operators.quality.profile import profile_columns
from tillhouse.plans import deliveries, ingest
from tillhouse.plans.lake import BRONZE
from tillhouse.queries import inputs
from tillhouse.sources.schemas import ORDERS, REVIEWS, SOURCES, TableSpec

FRESHNESS_CHECK_TIME = datetime(2025, 2, 1, tzinfo=UTC)


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, spec: TableSpec
) -> DataFrame:
    path = inputs.get_output_lake(spark, output_dir).path(BRONZE, spec.name)
    return ingest.ingest_landed_files(inputs.landed_files(spark, data_dir), spec, path)


def bronze_orders_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed order files into a typed bronze table, flagging invalid timestamps and malformed records."""
    bronze = _ingest(spark, data_dir, output_dir, ORDERS)
    return bronze.select("file_id", *ORDERS.columns, "bad_timestamps", "malformed")


def bronze_reviews_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed review files into a typed bronze table, preserving multi-line comments."""
    return _ingest(spark, data_dir, output_dir, REVIEWS).select(
        "file_id", *REVIEWS.columns
    )


def bronze_evolving_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed files by source with schema evolution and profile all columns, including undeclared ones."""
    lake = inputs.get_output_lake(spark, output_dir)
    bronze = ingest.ingest_with_schema_evolution(
        inputs.landed_files(spark, data_dir), lake.root
    )
    profiles = union_all(
        profile_columns(bronze[name].drop(*ingest.AUDIT_COLUMNS), SOURCES[name])
        for name in SOURCES
    )
    report = profiles.join(
        spark.read.parquet(lake.rejects_path), ["source_name", "column_name"], "left"
    )
    return report.fillna({"rejected_values": 0}).select(
        *profiles.drop("total").columns, "rejected_values", "total"
    )


def landed_drops_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish deliveries that pass completeness, contract and quality gate checks, and report rejection reasons."""
    lake = inputs.get_output_lake(spark, output_dir)
    return cast_money_to_double(
        deliveries.publish_drops(inputs.landed_files(spark, data_dir), lake.root)
    )


def file_contract_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate landed file headers, write each file as accepted or quarantined, and return the results."""
    path = inputs.get_output_lake(spark, output_dir).path("screened", "landed_files")
    checked_files = ingest.quarantine_files(inputs.landed_files(spark, data_dir), path)
    return checked_files.select(
        "file_id", "source_name", "missing_columns", "repeated_columns", "verdict"
    )


def csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to detect type drift within each source."""
    return landing.detect_type_drift(inputs.landed_files(spark, data_dir))


def source_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery contains all eight sources and list any that are missing."""
    return landing.check_delivery_completeness(inputs.landed_files(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = FRESHNESS_CHECK_TIME
) -> DataFrame:
    """Check whether each source delivered a file in the 30 days before `as_of`."""
    return landing.source_freshness(inputs.landed_files(spark, data_dir), as_of)
