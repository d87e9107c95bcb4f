"""K-means customer clustering, as an alternative to the rule-based segments."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import or_zero, ratio, has_multiple_values

_CUSTOMERS_PER_TASK = 100_000


def _features() -> list[Column]:
    """Build RFM features, log-scaling long-tailed frequency and spend so resellers don't dominate."""
    spend = F.greatest(F.col("monetary_value").cast("double"), F.lit(0.0))
    return [F.col("recency_days").cast("double"), F.log("frequency"), F.log1p(spend)]


def customer_clusters(
    metrics: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a `cluster` to each `customer_metrics` row with a non-null recency.

    Clusters are numbered in ascending order of mean spend.
    """
    customers = metrics.filter(F.isnotnull("recency_days"))
    features = _features()
    summary = customers.agg(
        F.count("*").alias("customers"),
        F.array(*map(F.avg, features)).alias("means"),
        F.array(
            *[
                F.when(has_multiple_values(feature), F.stddev_pop(feature))
                for feature in features
            ]
        ).alias("scales"),
    ).first()
    if not summary.customers:
        return customers.withColumn("cluster", F.lit(1))

    standardized = [
        or_zero(ratio(feature - mean, F.lit(scale)))
        for feature, mean, scale in zip(features, summary.means, summary.scales)
    ]
    # Initial centroids are sampled by position, so partitioning and row order must be deterministic.
    num_partitions = math.ceil(summary.customers / _CUSTOMERS_PER_TASK)
    features_df = customers.withColumn("features", F.array(*standardized))
    training_df = features_df.repartition(
        num_partitions, "customer_unique_id"
    ).sortWithinPartitions("customer_unique_id")
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, maxIter=100, solver="row").fit(
        training_df
    )

    predictions = model.transform(features_df)
    mean_spend = (
        predictions.groupBy("prediction")
        .agg(F.avg("monetary_value").alias("mean"))
        .collect()
    )
    clusters_by_spend = [
        row.prediction
        for row in sorted(mean_spend, key=lambda row: (row.mean, row.prediction))
    ]
    cluster_id = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return predictions.select(*customers.columns, cluster_id.alias("cluster"))
