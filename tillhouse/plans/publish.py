"""Publish the order fact table if it passes the quality gate."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import QualityGateError
from tillhouse.functions.labels import PASS
from tillhouse.operators.facts import order_fact
from tillhouse.operators.quality.checks import CHECK_TYPE
from tillhouse.operators.quality.gate import evaluate_gate
from tillhouse.operators.tables import ShopTables
from tillhouse.plans.lake import Lake
from tillhouse.session import cached
from tillhouse.sources.documents import read_json_documents, write_json_document
from tillhouse.sources.run_state import record_success

REPORT_SCHEMA = f"generated_at_utc timestamp, status string, checks array<{CHECK_TYPE}>"


def save_report(report_df: DataFrame, path: str) -> list[str]:
    """Write the single-row output of `run_checks` as a JSON report. Returns the failed check names."""
    report = report_df.first().asDict(recursive=True)
    timestamped_report = {"generated_at_utc": datetime.now(UTC).isoformat(), **report}
    write_json_document(report_df.sparkSession, path, timestamped_report)
    return [check["name"] for check in report["checks"] if check["status"] != PASS]


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report as one row per check, each with the overall `report_status`."""
    report_df = read_json_documents(spark, path, REPORT_SCHEMA)
    return report_df.select(F.inline("checks"), F.col("status").alias("report_status"))


def enforce_gate(silver: ShopTables, fact: DataFrame, report_path: str) -> None:
    """Validate `fact` and save the quality report, then raise `QualityGateError` if any check failed."""
    failed_checks = save_report(evaluate_gate(silver, fact), report_path)
    if failed_checks:
        raise QualityGateError(failed_checks)


def write_gated_fact(
    lake: Lake,
    silver: ShopTables,
    report_path: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the fact table once, save its quality report, and overwrite it in gold if all checks pass.

    Otherwise raises `QualityGateError` and leaves gold unchanged. Returns the written fact table.
    """
    with cached(order_fact(silver)) as candidate_df:
        enforce_gate(silver, candidate_df, report_path or lake.report_path)
        return lake.replace_fact(candidate_df, run_time)


def publish_fact(
    lake: Lake, silver: ShopTables, report_path: str | None = None
) -> DataFrame:
    """Publish the fact table without rebuilding the marts, and record the successful run."""
    fact = write_gated_fact(lake, silver, report_path)
    record_success(fact, lake.state_path)
    return fact
