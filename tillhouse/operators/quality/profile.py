"""Column-level profiling of stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from tillhouse.operators.columns import quoted
from tillhouse.sources.schemas import TableSpec


def _sum_column(field: StructField) -> Column:
    if not isinstance(field.dataType, NumericType):
        return F.lit(None)
    column = F.col(quoted(field.name))
    return F.sum(
        column.cast("decimal(28,0)")
        if isinstance(field.dataType, IntegralType)
        else column
    )


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report each column's type, non-null count and sum (if numeric) in a single scan."""
    column_stats = [
        F.struct(
            F.lit(spec.name).alias("source_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.name in spec.columns).alias("declared"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(quoted(field.name)).alias("filled_values"),
            _sum_column(field).cast("double").alias("total"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
