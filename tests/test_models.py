"""Test fitted models against dense NumPy reference solutions and predictions against held-out orders."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.comparison import (
    assert_same_records,
    index_by_key,
    collect_records,
    sql_records,
)
from tests.made_up import (
    utc_timestamp,
    order,
    make_valid_sources,
    make_dirty_tables,
    write_tables,
)
from tillhouse.operators.models.clusters import customer_clusters
from tillhouse.operators.models.conversion import conversion_model
from tillhouse.queries import models
from tillhouse.queries.sql_text import expand_sql_references, load_sql
from tillhouse.session import overridden

RISK_MODELS = {"late": models.late_delivery_model, "poor": models.poor_review_model}


@pytest.mark.parametrize("data", ["sf0.01", "unruly"])
def test_delay_attribution_matches_ridge_regression(spark, data_dirs, data):
    query = """
        SELECT seller_id AS seller, customer_state AS state, least(greatest(delivery_days, 0), 90) AS y
        FROM {{order_fact}} JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) USING (order_id)
        WHERE order_status = 'delivered' AND delivery_days IS NOT NULL AND seller_id IS NOT NULL
    """
    rows = sql_records(data_dirs[data], expand_sql_references(query))
    levels = list(
        {(factor, row[factor]) for row in rows for factor in ("seller", "state")}
    )
    design = np.array(
        [[row[factor] == level for factor, level in levels] for row in rows], float
    )
    days = np.array([row["y"] for row in rows], float)
    ridge_matrix = design.T @ design + 10 * np.eye(len(levels))
    effects = np.linalg.solve(ridge_matrix, design.T @ (days - days.mean()))
    expected = [
        {
            "factor": factor,
            "level": level,
            "observations": int(indicator.sum()),
            "raw_days": float(indicator @ days / indicator.sum()),
            "adjusted_days": float(days.mean() + effect),
        }
        for (factor, level), indicator, effect in zip(levels, design.T, effects)
    ]
    assert_same_records(
        collect_records(models.delay_attribution(spark, data_dirs[data])), expected
    )


def dense_conversion_fit(experiment_name, pdf):
    is_treated = pdf.variant == "treatment"
    scaled_features = [
        pdf.payment_value / 100,
        pdf.freight_value / 100,
        pdf.delivery_days / 10,
    ]
    x = np.column_stack([np.ones(len(pdf)), is_treated, *scaled_features])
    y = pdf.converted.to_numpy()
    weights = np.zeros(5)

    def predict_proba(offset=0.0):
        return 1 / (1 + np.exp(-(x @ weights + offset)))

    for _ in range(500):
        hessian = (x.T * predict_proba() * (1 - predict_proba())) @ x + np.eye(5)
        weights += 0.2 * np.linalg.solve(hessian, x.T @ (y - predict_proba()) - weights)
    return {
        "experiment_name": experiment_name,
        "users": len(pdf),
        "treatment_odds_ratio": float(np.exp(weights[1])),
        "adjusted_control_rate": float(predict_proba(-weights[1] * x[:, 1]).mean()),
        "adjusted_treatment_rate": float(
            predict_proba(weights[1] * (1 - x[:, 1])).mean()
        ),
        "log_loss": float(
            -np.log(np.where(y, predict_proba(), 1 - predict_proba())).mean()
        ),
    }


@pytest.mark.parametrize("data", ["sf0.01", "unruly"])
def test_conversion_model_converges_to_regularized_optimum(spark, data_dirs, data):
    exposures_pdf = pd.DataFrame(
        sql_records(data_dirs[data], load_sql("clean_exposures"))
    )
    expected = [
        dense_conversion_fit(experiment_name, group_pdf)
        for experiment_name, group_pdf in exposures_pdf.groupby("experiment_name")
        if group_pdf.variant.nunique() == 2
    ]
    assert_same_records(
        collect_records(models.conversion_model(spark, data_dirs[data])), expected
    )


def test_conversion_model_recovers_from_overshooting(spark):
    # Only the rare high-value orders convert, so the first full Newton step far overshoots the optimum.
    is_high_value = np.arange(2_000) < 20
    exposures_pdf = pd.DataFrame(
        {
            "experiment_name": "rare",
            "variant": ["control", "treatment"] * 1_000,
            "converted": (np.arange(2_000) < 10).astype(int),
            "payment_value": is_high_value * 1000.0,
            "freight_value": 0.0,
            "delivery_days": 12.0,
        }
    )
    fitted = collect_records(conversion_model(spark.createDataFrame(exposures_pdf)))
    assert_same_records(fitted, [dense_conversion_fit("rare", exposures_pdf)])


@pytest.mark.parametrize("data", ["sf0.001", "sf0.1", "unruly"])
def test_clusters_converge_with_low_inertia_and_are_numbered_by_spend(
    spark, data_dirs, data
):
    result_df = models.customer_clusters(spark, data_dirs[data])
    metrics_query = expand_sql_references(
        "FROM {{customer_metrics}} WHERE recency_days IS NOT NULL"
    )
    assert_same_records(
        collect_records(result_df.drop("cluster")),
        sql_records(data_dirs[data], metrics_query),
    )

    pdf = result_df.toPandas()
    features = [
        pdf.recency_days,
        np.log(pdf.frequency),
        np.log1p(pdf.monetary_value.clip(lower=0)),
    ]
    points = np.column_stack(
        [(values - values.mean()) / values.std(ddof=0) for values in features]
    )
    centroids = pd.DataFrame(points).groupby(pdf.cluster).mean().to_numpy()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.cluster - 1]
    assert sorted(pdf.cluster.unique()) == [1, 2, 3, 4, 5]
    assert pdf.groupby("cluster").monetary_value.mean().is_monotonic_increasing
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.35 * points.size


def test_clusters_do_not_depend_on_partitioning(spark, data_dirs):
    baseline = collect_records(models.customer_clusters(spark, data_dirs["sf0.01"]))
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, settings):
        assert_same_records(
            collect_records(models.customer_clusters(spark, data_dirs["sf0.01"])),
            baseline,
        )


def test_identical_customers_form_one_cluster(spark):
    columns = ["customer_unique_id", "recency_days", "frequency", "monetary_value"]
    metrics_df = spark.createDataFrame(
        [(f"u{n}", 3, 3, 0.1) for n in range(9)], columns
    )
    assert {row.cluster for row in customer_clusters(metrics_df).collect()} == {1}


def held_out_orders(data_dir, label):
    query = """
        SELECT order_id, 1 - delivered_on_time AS late, (review_score <= 2)::INT AS poor
        FROM {{order_fact}}
        QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND order_status = 'delivered'
            AND order_purchase_timestamp::DATE >= DATE '2024-07-01'
    """
    rows = sql_records(data_dir, expand_sql_references(query))
    return {
        row["order_id"]: row[label]
        for row in rows
        if label == "poor" or row[label] is not None
    }


@pytest.mark.parametrize(("label", "least_auc"), [("late", 0.65), ("poor", 0.68)])
def test_risk_models_meet_auc_and_calibration_thresholds_on_holdout(
    spark, data_dirs, label, least_auc
):
    result_df = RISK_MODELS[label](spark, data_dirs["sf0.1"])
    assert dict(result_df.select("order_id", label).collect()) == held_out_orders(
        data_dirs["sf0.1"], label
    )
    pdf = result_df.dropna(subset=label).toPandas()
    is_positive = pdf[label] == 1
    probabilities = pdf[f"{label}_probability"]
    auc = (probabilities.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert auc >= least_auc
    assert probabilities.mean() == pytest.approx(is_positive.mean(), abs=0.05)


@pytest.mark.parametrize("label", RISK_MODELS)
def test_holdout_outcomes_do_not_leak_into_predictions(spark, tmp_path: Path, label):
    tables = make_dirty_tables(orders=600)
    data_dir = write_tables(tmp_path / "before", tables)
    before = index_by_key(RISK_MODELS[label](spark, data_dir), "order_id")
    assert {
        order_id: row[label] for order_id, row in before.items()
    } == held_out_orders(data_dir, label)

    outcome_columns = [
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    for row in tables["reviews"]:
        if row.get("order_id") in before:
            row["review_score"] = 1
    for row in tables["shop_orders"]:
        if label == "late" and row["order_id"] in before:
            row.update(dict.fromkeys(outcome_columns, utc_timestamp("2030-01-01")))
    after = index_by_key(
        RISK_MODELS[label](spark, write_tables(tmp_path / "after", tables)), "order_id"
    )

    probabilities = {
        order_id: row[f"{label}_probability"] for order_id, row in before.items()
    }
    assert len(set(probabilities.values())) > 1 and all(
        0 <= p <= 1 for p in probabilities.values()
    )
    assert {
        order_id: row[f"{label}_probability"] for order_id, row in after.items()
    } == pytest.approx(probabilities)


@pytest.mark.parametrize("label", RISK_MODELS)
def test_probability_defaults_to_half_without_training_data(spark, tmp_path, label):
    holdout_order = order("a", "2024-07-01", order_delivered_customer_date="2024-07-09")
    result_df = RISK_MODELS[label](
        spark, write_tables(tmp_path, make_valid_sources([holdout_order]))
    )
    assert [row[f"{label}_probability"] for row in result_df.collect()] == [0.5]
