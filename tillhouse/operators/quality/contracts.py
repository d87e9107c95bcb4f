"""Validate raw source tables against their data contracts: columns, keys, values and relationships."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.labels import join_matching_names, pass_or_fail
from tillhouse.functions.numbers import or_zero, ratio
from tillhouse.functions.orders import is_delivered
from tillhouse.operators.columns import INGESTED_AT, deduplicate_rows, quoted, union_all
from tillhouse.operators.keys import join_aggregate
from tillhouse.operators.quality.checks import rate_at_most, run_checks
from tillhouse.operators.tables import ShopTables, TableKey
from tillhouse.sources.schemas import (
    MONEY_TYPE,
    ORDER_STATUSES,
    ORDERS,
    SOURCES,
    TableSpec,
)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def build_column_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each required column's presence, type and null count. Missing columns count as all null."""

    def build_table_report(table: str, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(name in dtypes).alias("present"),
                F.lit(dtypes.get(name)).cast("string").alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - (F.count(name) if name in dtypes else 0)).alias(
                    "null_count"
                ),
            )
            for name in SOURCES[table].required
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(
        build_table_report(table, df) for table, df in tables.items()
    ).withColumns(
        {
            "null_rate": or_zero(ratio("null_count", "row_count")),
            "status": pass_or_fail(F.col("present") & (F.col("null_count") == 0)),
        }
    )


def leading_key(table: str) -> TableKey:
    """Return the table and its primary key's id column. Key checks are cheaper if it is known to be unskewed."""
    return table, SOURCES[table].key[0]


def key_line_number(spec: TableSpec) -> Column:
    """Return the line number of a composite key, or null for a single-column key."""
    return (F.col(spec.key[1]) if len(spec.key) > 1 else F.lit(None)).cast("int")


def _count_rows_per_key(tables: ShopTables, table: str) -> DataFrame:
    """Count the raw rows and distinct rows for each primary key value."""
    key_columns = SOURCES[table].key
    raw_df = tables.raw_by(*leading_key(table))
    distinct_rows = raw_df.groupBy(*map(quoted, raw_df.drop(INGESTED_AT).columns)).agg(
        F.count("*").alias("_copies")
    )
    key_counts = distinct_rows.groupBy(*key_columns).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("versions")
    )
    return key_counts.select(
        F.lit(table).alias("table_name"),
        F.col(key_columns[0]).alias("key_id"),
        key_line_number(SOURCES[table]).alias("key_number"),
        "row_count",
        "versions",
        _any(map(F.isnull, key_columns)).alias("null_key"),
    )


def build_primary_key_report(tables: ShopTables) -> DataFrame:
    """Report whether each table's primary key is unique and non-null, ignoring exact duplicates."""
    null_key = F.col("null_key")
    versions = F.col("versions")
    counts = union_all(
        _count_rows_per_key(tables, table).agg(
            F.lit(table).alias("table_name"),
            or_zero(F.sum(versions)).alias("distinct_rows"),
            or_zero(F.sum(F.col("row_count") - versions)).alias("exact_repeats"),
            or_zero(F.sum(F.when(null_key, versions))).alias("null_key_rows"),
            F.count_if(~null_key & (versions > 1)).alias("duplicate_keys"),
        )
        for table in tables.frames
    )
    return counts.withColumns(
        {
            "duplicate_rate": or_zero(ratio("duplicate_keys", "distinct_rows")),
            "status": pass_or_fail(
                F.col("null_key_rows") + F.col("duplicate_keys") == 0
            ),
        }
    )


def find_duplicate_keys(tables: ShopTables) -> DataFrame:
    """Return the non-null keys with multiple rows, flagged as `conflicting` if those rows differ."""
    return (
        union_all(_count_rows_per_key(tables, table) for table in tables.frames)
        .filter(~F.col("null_key") & (F.col("row_count") > 1))
        .drop("null_key")
        .withColumn("conflicting", F.col("versions") > 1)
    )


def build_status_report(
    orders: DataFrame, allowed: Sequence[str] = ORDER_STATUSES
) -> DataFrame:
    """Report each status's share of the deduplicated orders and whether it exactly matches an allowed value."""
    status_counts = orders.groupBy("order_status").agg(F.count("*").alias("order_rows"))
    return status_counts.select(
        "order_status",
        F.col("order_status").isin(*allowed).eqNullSafe(True).alias("allowed"),
        "order_rows",
        ratio("order_rows", status_counts.agg(F.sum("order_rows")).scalar()).alias(
            "share"
        ),
    )


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values with no parent row, and the number of distinct rows referencing each.

    Child and parent keys of all relationships are unioned and aggregated once by column name and
    value, so hot keys are partially aggregated within each task and no join is needed.
    """
    child_keys, parents = {}, {}
    for table, df in tables.items():
        foreign_keys = {
            key: parent
            for key, parent in SOURCES[table].parents.items()
            if parent in tables
        }
        if foreign_keys:
            child_df = deduplicate_rows(df).withColumn("child_table", F.lit(table))
            child_keys[table] = child_df.unpivot(
                "child_table", list(foreign_keys), "column_name", "missing_value"
            )
            parents.update(foreign_keys)
    parent_keys = [
        tables[parent].select(
            F.lit(key).alias("column_name"), F.col(key).alias("missing_value")
        )
        for key, parent in parents.items()
    ]
    rows_per_child = F.map_from_arrays(
        F.lit(list(child_keys)),
        F.array(*[F.count_if(F.col("child_table") == table) for table in child_keys]),
    )
    return (
        union_all([*child_keys.values(), *parent_keys])
        .filter(F.isnotnull("missing_value"))
        .groupBy("column_name", "missing_value")
        .agg(
            rows_per_child.alias("uses"),
            F.bool_or(F.isnull("child_table")).alias("has_parent"),
        )
        .filter(~F.col("has_parent"))
        .select(
            "column_name",
            "missing_value",
            F.explode("uses").alias("child_table", "child_rows"),
        )
        .filter(F.col("child_rows") > 0)
        .select("child_table", "column_name", "missing_value", "child_rows")
    )


def with_violations(tables: ShopTables, table: str) -> DataFrame:
    """Add a `reasons` column listing each deduplicated row's contract violations (empty if valid).

    All rows that share a key are flagged, since there is no way to tell which one is correct.
    """
    spec = SOURCES[table]
    df = tables.by(*leading_key(table))
    if tables.is_even(*leading_key(table)):
        version_count = F.count("*").over(Window.partitionBy(*spec.key))
        counted_df = df.withColumn("_versions", version_count)
    else:
        key_counts = df.groupBy(*spec.key).agg(F.count("*").alias("_versions"))
        counted_df = join_aggregate(
            df, key_counts.filter(F.col("_versions") > 1), spec.key
        )
    status_columns = [F.col(name) for name in spec.columns if name == "order_status"]
    reasons = join_matching_names(
        {
            "missing_value": _any(map(F.isnull, spec.required)),
            "duplicate_key": (F.col("_versions") > 1) & ~_any(map(F.isnull, spec.key)),
            "bad_status": _any(
                ~status.isin(*ORDER_STATUSES) for status in status_columns
            ),
            "negative_amount": _any(
                F.col(name) < 0 for name in spec.columns_of_type(MONEY_TYPE)
            ),
        }
    )
    return counted_df.select(*map(quoted, df.columns), reasons.alias("reasons"))


def run_timeline_checks(orders: DataFrame, max_rate: float = 0.001) -> DataFrame:
    """Check that order timestamps are consistent with each other and with the order status.

    Inconsistent orders pass the quality gate, but they distort delivery days and the on-time rate.
    """
    purchased_at, approved_at, shipped_at, delivered_at, due_at = map(
        F.col, ORDERS.columns_of_type("timestamp")
    )
    violations = {
        "approved_before_purchase": approved_at < purchased_at,
        "handed_over_before_purchase": shipped_at < purchased_at,
        "delivered_before_purchase": delivered_at < purchased_at,
        "delivered_before_handover": delivered_at < shipped_at,
        "promised_before_purchase": F.to_date(due_at) < F.to_date(purchased_at),
        "delivered_without_time": is_delivered() & delivered_at.isNull(),
        "canceled_with_delivery": (F.col("order_status") == "canceled")
        & delivered_at.isNotNull(),
    }
    checks = [
        rate_at_most(name, F.count_if(condition), F.count("*"), max_rate)
        for name, condition in violations.items()
    ]
    return run_checks(orders, checks).select(F.inline("checks"))
