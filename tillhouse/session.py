"""Spark session configuration and helpers for jobs that run multiple actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # All dates in the library are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on AQE to split skewed partitions, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew handling must also apply to the final join of a cached plan.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Tuning for sessions created by the library. These settings do not affect results.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return configure(
        builder.config(map={**PREFERRED_SETTINGS, **(settings or {})}).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Results are returned in the order of `items`. A failure is raised only after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` and unpersist it on exit. Lost cache blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
