"""Streaming monitors for the change feed and the exposure log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import join_matching_names, pass_or_fail
from tillhouse.functions.numbers import ratio
from tillhouse.operators.changes import is_delete
from tillhouse.operators.experiments.design import (
    ARMS,
    DEFAULT_DESIGN,
    ExperimentDesign,
)
from tillhouse.operators.experiments.exposures import is_valid_exposure
from tillhouse.operators.experiments.readout import split_test
from tillhouse.operators.keys import join_aggregate, sum_per_key
from tillhouse.operators.quality.gate import MAXIMUM_RATES
from tillhouse.session import cached
from tillhouse.sources.schemas import ORDER_STATUSES
from tillhouse.sources.versions import MicroBatchTable, VersionedTable
from tillhouse.sources.workspace import materialize
from tillhouse.streaming.job import StreamJob, is_late_arrival, deduplicate_stream

_EXPERIMENT_DAY_KEYS = ("experiment_name", "exposure_date")


class QualityMonitor(StreamJob):
    """Count data contract violations per arrival date and write invalid changes to `quarantine`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str, customers: DataFrame):
        super().__init__(spark, base_dir)
        self.customers = customers
        self.received = VersionedTable(spark, self.path("updates"))
        self.quarantine = MicroBatchTable(spark, self.path("quarantine"))
        self.days = MicroBatchTable(
            spark, self.path("days"), merge=lambda df: sum_per_key(df, ["arrival_date"])
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.filter(~is_delete()))

    @cached_property
    def _known_ids(self) -> DataFrame:
        """Distinct customer IDs with a non-null `customer_unique_id`, materialized once by the first batch."""
        valid_customers = self.customers.filter(F.isnotnull("customer_unique_id"))
        return materialize(
            valid_customers.select("customer_id").distinct(), "known-customers"
        )

    def _with_known_customer(self, changes: DataFrame) -> DataFrame:
        """Add a `known_customer` flag to each change.

        A materialized batch has size statistics, so Spark can broadcast a small one to filter the
        customer IDs without a shuffle.
        """
        matched_ids = self._known_ids.join(
            changes.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        return join_aggregate(
            changes,
            matched_ids.withColumn("known_customer", F.lit(True)),
            ["customer_id"],
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        violations = {
            "missing_customer": F.isnull("known_customer"),
            "bad_status": ~F.col("order_status").isin(*ORDER_STATUSES).eqNullSafe(True),
            "missing_purchase_time": F.isnull("order_purchase_timestamp"),
        }
        with cached(
            self._with_known_customer(self.received.write(batch_df, batch_id))
        ) as changes:
            checked_changes = changes.select(
                *batch_df.columns, join_matching_names(violations).alias("reasons")
            )
            self.quarantine.write(
                checked_changes.filter(F.col("reasons") != ""), batch_id
            )
            daily_counts = changes.groupBy(
                F.to_date("arrived_at").alias("arrival_date")
            ).agg(
                F.count("*").alias("changes"),
                F.count_if(violations["missing_customer"]).alias("missing_customers"),
                F.count_if(violations["bad_status"]).alias("bad_statuses"),
                F.count_if(violations["missing_purchase_time"]).alias(
                    "missing_purchase_times"
                ),
            )
            self.days.write(daily_counts, batch_id)

    def result(self) -> DataFrame:
        within_threshold = (
            ratio("missing_customers", "changes")
            <= MAXIMUM_RATES["missing_customer_rate"]
        )
        no_invalid_fields = F.col("bad_statuses") + F.col("missing_purchase_times") == 0
        return self.days.read().withColumn(
            "status", pass_or_fail(within_threshold & no_invalid_fields)
        )


class ExperimentMonitor(StreamJob):
    """Count users and conversions per experiment and day, and flag daily sample ratio mismatch (SRM).

    Each distinct log entry counts once, including entries for retries. Late entries count only
    toward `late_rows`.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        design: ExperimentDesign = DEFAULT_DESIGN,
    ):
        super().__init__(spark, base_dir)
        self.design = design
        self.days = MicroBatchTable(
            spark,
            self.path("days"),
            merge=lambda df: sum_per_key(df, _EXPERIMENT_DAY_KEYS),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        exposures = stream_df.filter(is_valid_exposure()).withColumns(
            {
                "exposure_date": F.to_date("exposed_at"),
                "late": is_late_arrival("exposed_at", "logged_at"),
            }
        )
        return deduplicate_stream(
            exposures.select(
                "log_id", *_EXPERIMENT_DAY_KEYS, "variant", "converted", "late"
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        arm_filters = {arm: ~F.col("late") & (F.col("variant") == arm) for arm in ARMS}
        converted = F.col("converted") == 1
        daily_counts = batch_df.groupBy(*_EXPERIMENT_DAY_KEYS).agg(
            *[F.count_if(arm_filters[arm]).alias(f"{arm}_users") for arm in ARMS],
            *[
                F.count_if(arm_filters[arm] & converted).alias(f"{arm}_conversions")
                for arm in ARMS
            ],
            F.count_if("late").alias("late_rows"),
        )
        self.days.write(daily_counts, batch_id)

    def result(self) -> DataFrame:
        return self.days.read().withColumn(
            "srm_detected", split_test(self.design)["srm_detected"].eqNullSafe(True)
        )
