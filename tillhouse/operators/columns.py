"""Standardise tables: normalise names, enforce schemas, add audit timestamps and deduplicate rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.errors import DataError, MissingColumnsError
from tillhouse.functions.labels import join_matching_names
from tillhouse.functions.parsing import inferred_type, parse_as, parse_exported
from tillhouse.sources.schemas import TableSpec

INGESTED_AT = "_ingested_at"
TRANSFORMED_AT = "_transformed_at"
REJECTED = "_rejected"


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    missing = set(required_cols).difference(df.columns)
    if missing:
        raise MissingColumnsError(table_name, missing)


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names. Raise `DataError` if this produces duplicates."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise DataError(f"Column names clash once normalised: {', '.join(duplicates)}")
    return df.toDF(*names)


def rejected_column_names(
    raw: Mapping[str, Column], parsed: Mapping[str, Column]
) -> Column:
    """Build an audit column with the comma-separated names of columns that failed to parse."""
    return join_matching_names(
        {name: raw[name].isNotNull() & parsed[name].isNull() for name in raw}
    ).alias(REJECTED)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast a table to its declared schema, keeping any extra columns after the declared ones.

    Missing optional columns are filled with null. Strings not in their type's standard format,
    such as `12,50`, `1e3` or a time without a date, become null and the column is listed in `_rejected`.
    """
    require_columns(df, spec.required + spec.key, spec.name)
    source_types = dict(df.drop(REJECTED).dtypes)
    raw = {
        name: F.col(name) if name in source_types else F.lit(None)
        for name in spec.columns
    }
    parsed = {
        name: (
            parse_exported(raw[name], dtype)
            if source_types.get(name) == "string"
            else raw[name].try_cast(dtype)
        )
        for name, dtype in spec.columns.items()
    }
    return df.select(
        *[value.alias(name) for name, value in parsed.items()],
        *[quoted(name) for name in source_types if name not in spec.columns],
        rejected_column_names(raw, parsed),
    )


def infer_undeclared_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast each undeclared string column to the narrowest type that fits all its values. Triggers a scan."""
    extra_cols = {
        name: F.nullif(F.col(quoted(name)), F.lit(""))
        for name in df.columns
        if name not in spec.columns
    }
    dtypes = (
        zip(extra_cols, df.agg(*map(inferred_type, extra_cols.values())).first())
        if extra_cols
        else ()
    )
    parsed = {
        name: parse_as(extra_cols[name], dtype)
        for name, dtype in dtypes
        if dtype not in ("empty", "string")
    }
    return df.withColumns(parsed)


def count_rejected_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected values by `source_name` and `column_name`, omitting columns with none."""
    rejections = union_all(
        df.filter(F.col(REJECTED) != "").select(
            F.lit(table_name).alias("source_name"),
            F.explode(F.split(REJECTED, ",")).alias("column_name"),
        )
        for table_name, df in tables.items()
    )
    return rejections.groupBy("source_name", "column_name").agg(
        F.count("*").alias("rejected_values")
    )


def add_audit_timestamp(
    df: DataFrame, column: str, run_time: datetime | None = None
) -> DataFrame:
    """Add an audit timestamp as a literal, so retried tasks and later actions see the same value."""
    return df.withColumn(column, F.lit(run_time or datetime.now(UTC)))


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping the earliest ingestion time. Rows that only share a key are kept."""
    if INGESTED_AT not in df.columns:
        return df.distinct()
    data_cols = [quoted(name) for name in df.columns if name != INGESTED_AT]
    return df.groupBy(*data_cols).agg(F.min(INGESTED_AT).alias(INGESTED_AT))


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply this last, after all arithmetic."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
