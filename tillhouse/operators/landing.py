"""Parse and validate landing-zone CSV files from affiliate shops. Inputs have one row per file."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import (
    first_line,
    header_name,
    split_fields,
    split_records,
    strip_quotes,
)
from tillhouse.functions.labels import join_matching_names, pass_or_fail
from tillhouse.functions.parsing import inferred_type, parse_as
from tillhouse.operators.columns import REJECTED, rejected_column_names
from tillhouse.sources.schemas import SOURCES_WITH_CONTRACTS, SOURCES, TableSpec

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
MAX_RAW_AGE_HOURS = 720


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Replace `csv_text` with normalized `header` names and the unparsed data `records`."""
    lines = F.col("lines")
    return (
        files.withColumn("lines", split_records(F.col("csv_text")))
        .withColumn("header", F.transform(split_fields(F.get(lines, 0)), header_name))
        .withColumn("records", F.slice(lines, 2, F.size(lines)))
        .drop("csv_text", "lines")
    )


def _explode_records(split_files: DataFrame) -> DataFrame:
    """Explode to one row of `fields` per record. A file with no records yields one row with null `fields`."""
    # With an inner explode, Spark infers a filter that would split every file twice.
    exploded = split_files.withColumn("record", F.explode_outer("records")).drop(
        "records"
    )
    return exploded.withColumn("fields", split_fields(F.col("record")))


def _field_at(index: Column) -> Column:
    return F.nullif(F.get("fields", index), F.lit(""))


def parse_typed_records(
    files: DataFrame, spec: TableSpec, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse one source's files into a typed `values` struct per record, keeping the file metadata.

    Declared columns and `extra_columns` (name to type) are resolved by name against each file's header.
    No records are dropped: missing, empty and unparseable values become null. `_rejected` lists the
    columns that failed to parse, and `malformed` flags records whose field count differs from the header's.
    """
    types = {**spec.columns, **(extra_columns or {})}
    indexes = [F.array_position("header", name).cast("int") - 1 for name in types]
    split_files = _split_header_and_records(
        files.filter(F.col("source_name") == spec.name)
    )
    records = _explode_records(split_files.withColumn("indexes", F.array(*indexes)))
    raw = {name: _field_at(F.col("indexes")[i]) for i, name in enumerate(types)}
    typed = {name: parse_as(raw[name], data_type) for name, data_type in types.items()}
    return records.filter(F.isnotnull("record")).select(
        *files.drop("csv_text").columns,
        F.struct(*[value.alias(name) for name, value in typed.items()]).alias("values"),
        rejected_column_names(
            {name: raw[name] for name in spec.columns if types[name] != "string"}, typed
        ),
        (F.size("fields") != F.size("header")).alias("malformed"),
    )


def parse_files(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Flatten `parse_typed_records` output, with `file_id`, `landed_at` and a `bad_timestamps` count."""
    bad_timestamp_flags = [
        F.col(REJECTED).contains(name).cast("int")
        for name in spec.columns_of_type("timestamp")
    ]
    return parse_typed_records(files, spec).select(
        "file_id",
        "landed_at",
        "values.*",
        sum(bad_timestamp_flags, F.lit(0)).alias("bad_timestamps"),
        "malformed",
    )


def _extract_column_values(split_files: DataFrame, column_names: Column) -> DataFrame:
    """Unpivot `column_names` to one `value` per record and column. Duplicate headers use the first match."""
    positions = F.transform(
        column_names,
        lambda name: F.struct(
            name.alias("column_name"), F.array_position("header", name).alias("place")
        ),
    )
    records = _explode_records(split_files.withColumn("places", positions)).select(
        "*", F.inline_outer("places")
    )
    return records.filter(F.isnotnull("column_name")).withColumn(
        "value", _field_at(F.col("place").cast("int") - 1)
    )


def detect_type_drift(files: DataFrame) -> DataFrame:
    """Count files per source, column and inferred type. Multiple types for a column indicate drift."""
    per_file = (
        _extract_column_values(
            _split_header_and_records(files), F.array_distinct("header")
        )
        .groupBy("source_name", "file_id", "landed_at", "column_name")
        .agg(
            inferred_type(F.col("value")).alias("inferred_type"),
            F.count("value").alias("filled_values"),
        )
    )
    return per_file.groupBy("source_name", "column_name", "inferred_type").agg(
        F.count("*").alias("files"),
        F.sum("filled_values").alias("filled_values"),
        F.min("landed_at").alias("first_landed_at"),
    )


def infer_undeclared_columns(files: DataFrame) -> DataFrame:
    """Find each source's undeclared columns and infer a `data_type` compatible with all its files."""
    declared = [
        F.when(F.col("source_name") == name, F.lit(["", *spec.columns]))
        for name, spec in SOURCES.items()
    ]
    split_files = _split_header_and_records(files).withColumn(
        "undeclared", F.array_except("header", F.coalesce(*declared))
    )
    # Skip record parsing for files with no undeclared columns.
    split_files = split_files.withColumn(
        "records", F.when(F.size("undeclared") > 0, F.col("records"))
    )
    by_column = _extract_column_values(split_files, F.col("undeclared")).groupBy(
        "source_name", "column_name"
    )
    return by_column.agg(inferred_type(F.col("value")).alias("data_type")).replace(
        "empty", "string", "data_type"
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file per delivery and expected source, selected using file metadata only."""
    expected = files.filter(F.col("source_name").isin(*SOURCES))
    latest_id = F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")
    return expected.join(
        expected.groupBy("drop_id", "source_name").agg(latest_id).select("file_id"),
        "file_id",
        "left_semi",
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Validate file headers for sources with a contract, adding a `verdict` and any failure reasons.

    A file is quarantined if its header is missing a required column or has duplicate names. Column
    order, case and extra columns are ignored.
    """
    header_names = F.col("names")

    def find_missing_columns(source: str) -> Column:
        required = sorted(SOURCES[source].required)
        return F.when(
            F.col("source_name") == source,
            F.array_except(F.lit(required), header_names),
        )

    def is_duplicate(name: Column, index: Column) -> Column:
        return (name != "") & (F.array_position(header_names, name) <= index)

    fields = F.split(first_line(F.col("csv_text")), ",")
    missing = F.coalesce(*map(find_missing_columns, SOURCES_WITH_CONTRACTS))
    duplicates = F.sort_array(F.array_distinct(F.filter(header_names, is_duplicate)))
    is_valid = (F.col("missing_columns") == "") & (F.col("repeated_columns") == "")
    return (
        files.filter(F.col("source_name").isin(*SOURCES_WITH_CONTRACTS))
        .withColumn(
            "names", F.transform(fields, lambda field: header_name(strip_quotes(field)))
        )
        .withColumn("missing_columns", F.array_join(missing, ","))
        .withColumn("repeated_columns", F.array_join(duplicates, ","))
        .withColumn("verdict", F.when(is_valid, ACCEPTED).otherwise(QUARANTINED))
        .drop("names")
    )


def check_delivery_completeness(files: DataFrame) -> DataFrame:
    """Report each delivery's missing sources and its counts of unexpected and resent files."""
    file_counts = {
        source: F.count_if(F.col("source_name") == source) for source in sorted(SOURCES)
    }
    missing = join_matching_names(
        {source: count == 0 for source, count in file_counts.items()}
    )
    return files.groupBy("drop_id").agg(
        F.count("*").alias("files"),
        (F.count("*") - sum(file_counts.values())).alias("unexpected_files"),
        sum(F.greatest(count - 1, F.lit(0)) for count in file_counts.values()).alias(
            "resent_files"
        ),
        missing.alias("missing_sources"),
        (missing == "").alias("complete"),
        F.max("landed_at").alias("last_landed_at"),
    )


def source_freshness(
    files: DataFrame, as_of: datetime, max_age_hours: float = MAX_RAW_AGE_HOURS
) -> DataFrame:
    """Check the age of each source's latest file at `as_of`. Sources with no files also fail."""

    def summarize_arrivals(source: str) -> Column:
        landed_at = F.when(F.col("source_name") == source, F.col("landed_at"))
        return F.struct(
            F.lit(source).alias("source_name"),
            F.count(landed_at).alias("files"),
            F.max(landed_at).alias("newest_landed_at"),
        )

    age_micros = F.unix_micros(F.lit(as_of)) - F.unix_micros("newest_landed_at")
    return (
        files.filter(F.col("landed_at") <= as_of)
        .agg(F.array(*map(summarize_arrivals, sorted(SOURCES))).alias("sources"))
        .select(F.inline("sources"))
        .withColumn("age_hours", age_micros / 3_600_000_000)
        .withColumn("status", pass_or_fail(F.col("age_hours") <= max_age_hours))
    )
