"""Load each landed delivery from CSV into the gold fact table, or reject it with a reason.

All deliveries are processed in one batch. Order and customer IDs are combined with the delivery ID
into composite keys, so rows never join across deliveries and a bad delivery cannot affect another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import PASS
from tillhouse.functions.numbers import or_zero
from tillhouse.operators.columns import REJECTED, union_all
from tillhouse.operators.facts import FACT_SOURCES, order_fact
from tillhouse.operators.landing import (
    QUARANTINED,
    check_headers,
    check_delivery_completeness,
    get_latest_files,
    parse_typed_records,
)
from tillhouse.operators.quality.gate import evaluate_gate_by
from tillhouse.operators.tables import ShopTables
from tillhouse.plans.ingest import stage_by_source
from tillhouse.plans.lake import BRONZE, SILVER, Lake
from tillhouse.sources.run_state import record_success
from tillhouse.sources.schemas import ORDERS, SOURCES
from tillhouse.sources.workspace import materialize

INCOMPLETE = "incomplete"
FAILED = "failed"
PUBLISHED = "published"
REPORTS = "reports"
VERDICTS = "drop_verdicts"
CHECKS = "drop_checks"


def _concat_distinct(column: Column) -> Column:
    """Aggregate a small set of distinct values into a comma-separated string, in code-point order."""
    return F.array_join(F.sort_array(F.collect_set(column)), ",")


def _prevalidate_deliveries(
    lake: Lake, files_df: DataFrame, latest_files_df: DataFrame
) -> DataFrame:
    """Check each delivery's completeness and headers. `verdict` and `reasons` are null if it passes."""
    quarantined_df = lake.replace(
        "quarantine",
        "landed_files",
        check_headers(latest_files_df).filter(F.col("verdict") == QUARANTINED),
    )
    invalid_sources_df = quarantined_df.groupBy("drop_id").agg(
        _concat_distinct(F.col("source_name")).alias("broken")
    )
    verdict = F.when(~F.col("complete"), INCOMPLETE).when(
        F.isnotnull("broken"), QUARANTINED
    )
    reasons = F.when(F.col("complete"), F.col("broken")).otherwise(
        F.col("missing_sources")
    )
    deliveries_df = check_delivery_completeness(files_df).join(
        invalid_sources_df, "drop_id", "left"
    )
    return materialize(
        deliveries_df.select(
            "drop_id", verdict.alias("verdict"), reasons.alias("reasons")
        ),
        "drops",
    )


def _scope_ids_by_delivery(silver: Mapping[str, DataFrame]) -> ShopTables:
    """Convert the fact sources' join keys to (drop_id, id). Orders with a null ID keep their drop_id."""

    def build_composite_key(table: str, join_key: str) -> Column:
        composite_key = F.struct("drop_id", F.col(join_key).alias("id"))
        return (
            composite_key
            if (table, join_key) == (ORDERS.name, "order_id")
            else F.when(F.isnotnull(join_key), composite_key)
        )

    frames = {table: silver[table] for table in FACT_SOURCES}
    for table, join_key in ShopTables(frames).join_keys():
        frames[table] = frames[table].withColumn(
            join_key, build_composite_key(table, join_key)
        )
    return ShopTables(frames).measured()


def _compute_gate_verdicts(
    checks_df: DataFrame, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    rejected_counts = [
        df.filter(F.col(REJECTED) != "").select(
            "drop_id", F.size(F.split(REJECTED, ",")).alias("rejected")
        )
        for df in bronze.values()
    ]
    reasons = _concat_distinct(F.when(F.col("status") != PASS, F.col("name")))
    return (
        union_all([checks_df, *rejected_counts])
        .groupBy("drop_id")
        .agg(
            F.when(reasons == "", PUBLISHED).otherwise(FAILED).alias("verdict"),
            reasons.alias("reasons"),
            or_zero(F.sum("rejected")).alias("rejected_values"),
        )
    )


def publish_drops(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Validate each delivery's latest files and overwrite the gold fact table with passing deliveries.

    A delivery is `incomplete` if it lacks any of the eight sources, `quarantined` if a header violates
    its contract, `failed` if its fact rows fail the quality gate, and otherwise `published`. Verdicts
    and checks are written before gold, and the run state last. Returns each delivery's verdict and
    gold totals.
    """
    lake = Lake(files_df.sparkSession, output_dir)
    latest_files_df = stage_by_source(get_latest_files(files_df))
    prevalidation_df = _prevalidate_deliveries(lake, files_df, latest_files_df)
    eligible_ids_df = prevalidation_df.filter(F.isnull("verdict")).select("drop_id")
    eligible_files_df = latest_files_df.join(eligible_ids_df, "drop_id", "left_semi")
    records = {
        name: parse_typed_records(eligible_files_df, spec)
        for name, spec in SOURCES.items()
    }
    bronze = lake.replace_all(
        BRONZE,
        {
            name: records[name].select("drop_id", "values.*", REJECTED)
            for name in SOURCES
        },
    )
    silver = _scope_ids_by_delivery(
        lake.replace_all(
            SILVER, {name: bronze[name].drop(REJECTED).distinct() for name in SOURCES}
        )
    )

    drop_id = F.col("order_id.drop_id")
    fact_df = materialize(order_fact(silver), "candidates")
    checks_df = lake.replace(
        REPORTS, CHECKS, evaluate_gate_by(silver, fact_df, drop_id, eligible_ids_df)
    )
    verdicts_df = union_all(
        [
            prevalidation_df.filter(F.isnotnull("verdict")),
            _compute_gate_verdicts(checks_df, bronze),
        ]
    )
    verdicts_df = lake.replace(REPORTS, VERDICTS, verdicts_df)

    published_ids_df = verdicts_df.filter(F.col("verdict") == PUBLISHED).select(
        "drop_id"
    )
    fact_df = fact_df.withColumns(
        {"drop_id": drop_id, "order_id": F.col("order_id.id")}
    )
    gold_df = lake.replace_fact(fact_df.join(published_ids_df, "drop_id", "left_semi"))
    record_success(gold_df, lake.state_path)

    sum_exprs = [F.sum(name).alias(name) for name in ("item_revenue", "payment_value")]
    totals_df = gold_df.groupBy("drop_id").agg(
        F.count("*").alias("fact_rows"), *sum_exprs
    )
    return verdicts_df.join(totals_df, "drop_id", "left").withColumns(
        {name: or_zero(name) for name in totals_df.columns[1:]}
    )
