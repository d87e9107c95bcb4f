"""Resumable weekly refresh job that runs the full build followed by the experiment.

Each completed stage writes a success marker under the run ID. Rerunning with the same ID skips
completed stages, and an incomplete stage overwrites its partial output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import EmptyArmError, QualityGateError
from tillhouse.functions.numbers import or_zero
from tillhouse.operators.columns import union_all
from tillhouse.operators.experiments.design import DEFAULT_DESIGN, ExperimentDesign
from tillhouse.operators.experiments.readout import flatten_results
from tillhouse.plans.experiments import read_result, run_order_experiment
from tillhouse.plans.lake import (
    CUSTOMER_MART,
    DAILY_MART,
    FACT,
    GOLD,
    SELLER_MART,
    Lake,
)
from tillhouse.plans.lakehouse import build_lakehouse
from tillhouse.plans.publish import read_report
from tillhouse.sources import filesystem
from tillhouse.sources.csv_files import CsvDelivery
from tillhouse.sources.documents import write_json_document
from tillhouse.sources.run_state import read_processed_partitions

logger = logging.getLogger(__name__)

HEADLINE_SCHEMA = """
    gate_status string, partitions bigint, orders bigint, revenue decimal(38,2), seller_rows bigint,
    customer_rows bigint, decision string, absolute_lift double, p_value double, srm_detected boolean
"""


def current_week() -> str:
    return f"{datetime.now(UTC):%G-W%V}"


@dataclass(frozen=True)
class WeeklyRefresh:
    """A single refresh run. `run_id` defaults to the ISO week, so a scheduler retry resumes the run."""

    source: CsvDelivery | str
    lake: Lake
    run_id: str = field(default_factory=current_week)
    design: ExperimentDesign = DEFAULT_DESIGN
    bucketed: bool = True
    retries: int = 2

    @property
    def report_path(self) -> str:
        return self.lake.path("runs", self.run_id, "quality.json")

    def run(self) -> None:
        """Run the remaining stages. If the build fails, the error propagates and the experiment is skipped."""
        self.build()
        self.experiment()

    def build(self) -> None:
        spark = self.lake.spark
        root = self.lake.root
        report_path = self.report_path
        self._once(
            "build",
            lambda: build_lakehouse(
                spark, self.source, root, report_path, self.bucketed
            ),
        )

    def experiment(self) -> None:
        if not self.is_finished("build"):
            raise RuntimeError(
                f"Run {self.run_id} has no finished build to experiment on"
            )
        spark = self.lake.spark
        fact_dir = self.lake.path(GOLD, FACT)
        self._once(
            "experiment",
            lambda: run_order_experiment(
                spark, fact_dir, self.lake.experiment_dir, self.design
            ),
        )

    def is_finished(self, stage: str) -> bool:
        return filesystem.exists(self.lake.spark, self._marker(stage))

    def _marker(self, stage: str) -> str:
        return self.lake.path("runs", self.run_id, f"{stage}.done.json")

    def _once(self, stage: str, run_stage: Callable[[], object]) -> None:
        if self.is_finished(stage):
            logger.info("Stage %s of run %s is already finished", stage, self.run_id)
            return
        for retries_left in range(self.retries, -1, -1):
            try:
                run_stage()
                break
            except Exception as error:
                # Data validation failures are deterministic, so they are not retried.
                if not retries_left or isinstance(
                    error, (QualityGateError, EmptyArmError)
                ):
                    raise
                logger.warning(
                    "Stage %s of run %s failed; retrying",
                    stage,
                    self.run_id,
                    exc_info=True,
                )
        success_marker = {"finished_at": datetime.now(UTC).isoformat()}
        write_json_document(self.lake.spark, self._marker(stage), success_marker)

    def headlines(self) -> DataFrame:
        """Return dashboard summary metrics from the stored outputs, with nulls for incomplete stages."""
        lake, spark = self.lake, self.lake.spark
        report_df = read_report(spark, self.report_path)
        metric_dfs = [report_df.select(F.col("report_status").alias("gate_status"))]
        if self.is_finished("build"):
            marts = lake.read_all(GOLD, (DAILY_MART, SELLER_MART, CUSTOMER_MART))
            daily_df = marts[DAILY_MART].filter(F.isnotnull("order_date"))
            metric_dfs += [
                read_processed_partitions(spark, lake.state_path).agg(
                    F.count("*").alias("partitions")
                ),
                daily_df.agg(
                    *[
                        or_zero(F.sum(name)).alias(name)
                        for name in ("orders", "revenue")
                    ]
                ),
                marts[SELLER_MART].agg(F.count("*").alias("seller_rows")),
                marts[CUSTOMER_MART].agg(F.count("*").alias("customer_rows")),
            ]
        if self.is_finished("experiment"):
            result_df = flatten_results(read_result(spark, lake.experiment_dir))
            metric_dfs.append(
                result_df.select("decision", "absolute_lift", "p_value", "srm_detected")
            )
        combined_df = union_all(metric_dfs).to(StructType.fromDDL(HEADLINE_SCHEMA))
        return combined_df.agg(
            *[F.max(name).alias(name) for name in combined_df.columns]
        )
