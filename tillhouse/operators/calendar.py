"""Gap filling for time series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.sources.workspace import materialize


def fill_calendar(
    df: DataFrame,
    period_col: str,
    series_cols: Sequence[str] = (),
    step: Literal["DAY", "MONTH"] = "DAY",
) -> DataFrame:
    """Fill in missing periods so that every series spans the overall date range.

    `df` must have at most one row per series and period. Added rows have null metrics, and rows
    with a null period are dropped.
    """
    observed = materialize(df.filter(F.col(period_col).isNotNull()), "series")
    periods = observed.agg(
        F.sequence(F.min(period_col), F.max(period_col), F.expr(f"INTERVAL 1 {step}"))
    )
    date_spine = (
        observed.select(*series_cols)
        .distinct()
        .withColumn(period_col, periods.scalar())
        .withColumn(period_col, F.explode(period_col))
    )
    metric_aggs = [
        F.max(name).alias(name)
        for name in observed.drop(*series_cols, period_col).columns
    ]
    return (
        union_all([observed, date_spine])
        .groupBy(*series_cols, period_col)
        .agg(*metric_aggs)
    )
