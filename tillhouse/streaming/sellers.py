"""Running seller totals from a stream of order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.operators.keys import sum_per_key
from tillhouse.sources.versions import MicroBatchTable
from tillhouse.streaming.job import StreamJob, deduplicate_stream


class SellerTotals(StreamJob):
    """Maintain line item, order, revenue and freight totals per seller, matching the batch mart.

    Items have no arrival time, so duplicates are dropped no matter how late they arrive. Streaming
    does not support distinct aggregations, so orders are counted by deduplicating
    (seller_id, order_id) pairs.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.totals = MicroBatchTable(
            spark, self.path("totals"), merge=lambda df: sum_per_key(df, ["seller_id"])
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        seller_orders = stream_df.select(
            "seller_id", "order_id", F.lit(False).alias("is_line")
        )
        return deduplicate_stream(
            union_all([stream_df.withColumn("is_line", F.lit(True)), seller_orders])
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy("seller_id").agg(
            F.count_if("is_line").alias("item_rows"),
            F.count_if(~F.col("is_line") & F.isnotnull("order_id")).alias("orders"),
            F.sum("price").alias("item_revenue"),
            F.sum("freight_value").alias("freight_value"),
        )
        self.totals.write(batch_totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
