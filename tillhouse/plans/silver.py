"""Build and read the silver layer and the manifest that records its completion status and layout."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tillhouse.errors import DataError
from tillhouse.operators.columns import REJECTED, deduplicate_rows
from tillhouse.operators.facts import FIRST_JOIN_KEYS
from tillhouse.operators.tables import ShopTables
from tillhouse.plans.lake import SILVER, Lake
from tillhouse.session import run_concurrently, get_shuffle_partitions
from tillhouse.sources.documents import read_json_documents, write_json_document
from tillhouse.sources.parquet import read_bucketed, replace_bucketed

_MANIFEST = "manifest.json"
_MANIFEST_SCHEMA = """
    complete boolean, files map<string, string>, buckets int,
    even_keys array<array<string>>, bucket_keys array<array<string>>
"""
_MIN_ROWS_PER_BUCKET = 20_000


def _bucket_count(largest_df: DataFrame) -> int:
    """Choose one bucket per shuffle partition, capped to respect Spark's limit and avoid small files."""
    spark = largest_df.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return max(
        min(
            get_shuffle_partitions(spark),
            max_buckets,
            largest_df.count() // _MIN_ROWS_PER_BUCKET,
        ),
        2,
    )


def _file_digest(df: DataFrame) -> str:
    """Hash a table's file names to detect overwrites, since Spark generates new names on every write."""
    file_names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    return hashlib.sha256("/".join(file_names).encode()).hexdigest()


def build_silver(
    lake: Lake, bronze: Mapping[str, DataFrame], bucketed: bool
) -> ShopTables:
    """Deduplicate the bronze tables and write them to silver.

    If `bucketed` is set, tables whose fact join key is not skewed are bucketed by that key.
    Deduplication and bucketing share a single shuffle.
    """
    unskewed_keys = ShopTables(bronze).measured().even_keys
    bucket_keys = unskewed_keys.intersection(
        FIRST_JOIN_KEYS.items() if bucketed else ()
    )
    num_buckets = _bucket_count(bronze["order_items"])

    def write_silver_table(table: str) -> DataFrame:
        df = bronze[table].drop(REJECTED)
        key = FIRST_JOIN_KEYS.get(table)
        if (table, key) not in bucket_keys:
            return lake.replace(SILVER, table, deduplicate_rows(df))
        return replace_bucketed(
            deduplicate_rows(df.repartition(num_buckets, key)),
            lake.path(SILVER, table),
            key,
            num_buckets,
        )

    write_json_document(lake.spark, lake.path(SILVER, _MANIFEST), {"complete": False})
    silver = dict(zip(bronze, run_concurrently(lake.spark, write_silver_table, bronze)))
    manifest = {
        "complete": True,
        "files": {table: _file_digest(df) for table, df in silver.items()},
        "buckets": num_buckets,
        "even_keys": sorted(unskewed_keys),
        "bucket_keys": sorted(bucket_keys),
    }
    write_json_document(lake.spark, lake.path(SILVER, _MANIFEST), manifest)
    return ShopTables(silver, even_keys=unskewed_keys, bucket_keys=bucket_keys)


def read_silver(lake: Lake, tables: Collection[str]) -> ShopTables:
    """Read silver tables with the bucketing and key skew metadata from the manifest.

    Key skew is recomputed if the manifest is missing or does not match the tables' files.
    Raises `DataError` if the manifest marks the last build as incomplete.
    """
    manifest = None
    if lake.has(SILVER, _MANIFEST):
        manifest = read_json_documents(
            lake.spark, lake.path(SILVER, _MANIFEST), _MANIFEST_SCHEMA
        ).first()
        if not manifest.complete:
            raise DataError(
                f"The silver tables in {lake.root} come from different builds; run the build again"
            )
    silver = lake.read_all(SILVER, tables)
    if not manifest or any(
        manifest.files.get(table) != _file_digest(df) for table, df in silver.items()
    ):
        return ShopTables(silver).measured()
    bucket_keys = frozenset(
        (table, key) for table, key in manifest.bucket_keys if table in tables
    )
    for table, key in bucket_keys:
        silver[table] = read_bucketed(
            lake.spark, lake.path(SILVER, table), key, manifest.buckets
        )
    return ShopTables(
        silver,
        even_keys=frozenset(map(tuple, manifest.even_keys)),
        bucket_keys=bucket_keys,
    )
