"""Serve dashboard metrics from a published gold directory without rebuilding any tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.operators.columns import union_all
from tillhouse.operators.experiments.readout import flatten_results
from tillhouse.operators.sales import daily_trend, period_kpis
from tillhouse.operators.sellers import top_sellers
from tillhouse.plans.experiments import RESULT, read_result
from tillhouse.plans.lake import DAILY_MART, EXPERIMENT, SELLER_MART
from tillhouse.session import configure
from tillhouse.sources import filesystem

PANEL_METRICS = {
    "cards": ("orders", "revenue", "average_order_value", "on_time_rate"),
    "trend": ("revenue", "average_review_score", "average_delivery_days"),
    "sellers": ("item_revenue", "average_review_score"),
    "experiment": ("absolute_lift", "p_value", "srm_detected"),
}


def _build_panel(
    name: str, df: DataFrame, item: Column, label_column: str | None = None
) -> DataFrame:
    metrics = PANEL_METRICS[name]
    metric_map = F.map_from_arrays(
        F.lit(list(metrics)),
        F.array(*[F.col(metric).cast("double") for metric in metrics]),
    )
    return df.select(
        F.lit(name).alias("panel"),
        item.cast("string").alias("item"),
        F.explode(metric_map).alias("metric", "value"),
        (F.col(label_column) if label_column else F.lit(None))
        .cast("string")
        .alias("label"),
    )


def serve_dashboard(
    spark: SparkSession,
    gold_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one row per panel, item and metric, with a `value` and a `label` (seller ID or decision).

    The cards and trend panels cover `start` to `end`, defaulting to the entire daily mart. The top
    sellers and experiment panels ignore the date range and are omitted if their data does not exist.
    """
    daily_dir, seller_dir, experiment_dir = (
        filesystem.join(gold_dir, name)
        for name in (DAILY_MART, SELLER_MART, EXPERIMENT)
    )
    if not filesystem.exists(configure(spark), daily_dir):
        raise DataError(
            f"There is no daily mart in {gold_dir}; the build must run first"
        )
    daily_df = spark.read.parquet(daily_dir)
    panels = [
        _build_panel(
            "cards", period_kpis(daily_df, {"total": (start, end)}), F.col("period")
        ),
        _build_panel("trend", daily_trend(daily_df, (start, end)), F.col("order_date")),
    ]
    if filesystem.exists(spark, seller_dir):
        panels.append(
            _build_panel(
                "sellers",
                top_sellers(spark.read.parquet(seller_dir)),
                F.col("position"),
                "seller_id",
            )
        )
    if filesystem.exists(spark, filesystem.join(experiment_dir, RESULT)):
        result_df = flatten_results(read_result(spark, experiment_dir))
        panels.append(
            _build_panel("experiment", result_df, F.col("experiment_name"), "decision")
        )
    return union_all(panels)
