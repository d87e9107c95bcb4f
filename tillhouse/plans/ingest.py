"""Ingest raw data and quarantine files and rows that violate their data contract."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.operators.columns import (
    INGESTED_AT,
    REJECTED,
    count_rejected_values,
    add_audit_timestamp,
)
from tillhouse.operators.landing import (
    ACCEPTED,
    QUARANTINED,
    check_headers,
    parse_files,
    parse_typed_records,
    infer_undeclared_columns,
)
from tillhouse.operators.quality.contracts import with_violations
from tillhouse.operators.tables import ShopTables
from tillhouse.plans.lake import BRONZE, Lake
from tillhouse.sources.parquet import overwrite_table
from tillhouse.sources.schemas import SOURCES, TableSpec
from tillhouse.sources.workspace import generate_temp_path

AUDIT_COLUMNS = ("file_id", REJECTED, INGESTED_AT)
MAX_UNDECLARED_COLUMNS = 5_000


def ingest_landed_files(files_df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Overwrite a source's bronze table with the records parsed from its landed files."""
    return overwrite_table(
        add_audit_timestamp(parse_files(files_df, spec), INGESTED_AT), path
    )


def stage_by_source(files_df: DataFrame) -> DataFrame:
    """Stage the eight sources' files partitioned by source, so each load scans only its own files."""
    source_files_df = files_df.filter(F.col("source_name").isin(*SOURCES))
    return overwrite_table(
        source_files_df,
        generate_temp_path(files_df.sparkSession, "files"),
        ["source_name"],
    )


def ingest_with_schema_evolution(
    files_df: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite all eight bronze tables, keeping undeclared columns, and write rejected value counts.

    Each undeclared column gets the narrowest type that fits its values across the source's files.
    If its name collides with an audit column, it is suffixed with `_in_file`.
    """
    lake, run_time, files_df = (
        Lake(files_df.sparkSession, output_dir),
        datetime.now(UTC),
        stage_by_source(files_df),
    )
    undeclared_columns = sorted(
        infer_undeclared_columns(files_df).limit(MAX_UNDECLARED_COLUMNS + 1).collect()
    )
    if len(undeclared_columns) > MAX_UNDECLARED_COLUMNS:
        raise DataError(
            f"The files have over {MAX_UNDECLARED_COLUMNS} undeclared columns; do some lack a header?"
        )

    def build_bronze_table(spec: TableSpec) -> DataFrame:
        extra_columns = {
            row.column_name: row.data_type
            for row in undeclared_columns
            if row.source_name == spec.name
        }
        value_columns = [
            F.col("values")[name].alias(
                f"{name}_in_file" if name in AUDIT_COLUMNS else name
            )
            for name in (*spec.columns, *extra_columns)
        ]
        return add_audit_timestamp(
            parse_typed_records(files_df, spec, extra_columns).select(
                *value_columns, "file_id", REJECTED
            ),
            INGESTED_AT,
            run_time,
        )

    bronze = lake.replace_all(
        BRONZE, {name: build_bronze_table(spec) for name, spec in SOURCES.items()}
    )
    overwrite_table(count_rejected_values(bronze), lake.rejects_path)
    return bronze


def _write_partitioned_by_verdict(df: DataFrame, path: str) -> DataFrame:
    """One pass writes both `verdict=accepted` and `verdict=quarantined`, so they always add up."""
    return overwrite_table(df, path, ["verdict"])


def quarantine_files(files_df: DataFrame, path: str) -> DataFrame:
    """Write the landed files unchanged, quarantining those whose header violates the contract."""
    return _write_partitioned_by_verdict(check_headers(files_df), path)


def quarantine_rows(tables: ShopTables, table: str, path: str) -> DataFrame:
    """Write distinct rows with all their columns, quarantining contract violations with reasons."""
    verdict = F.when(F.col("reasons") == "", ACCEPTED).otherwise(QUARANTINED)
    return _write_partitioned_by_verdict(
        with_violations(tables, table).withColumn("verdict", verdict), path
    )
