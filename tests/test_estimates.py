"""Compare approximate and bootstrap estimates with exact results."""

import bisect
import math

import pytest

from tests.comparison import (
    assert_same_records,
    index_by_key,
    collect_records,
    sql_records,
)
from tillhouse.operators.experiments.bootstrap import bootstrap_interval
from tillhouse.queries import analysis, experiments
from tillhouse.queries.sql_text import expand_sql_references, load_sql
from tillhouse.session import overridden

on_large_and_dirty_data = pytest.mark.parametrize("data", ["sf0.1", "unruly"])


@on_large_and_dirty_data
def test_customer_estimates_are_within_five_percent(spark, data_dirs, data):
    sql = """
        SELECT ['month_state', 'month', 'state', 'total'][grouping(month, customer_state) + 1],
               month, customer_state, count(*), count(DISTINCT customer_unique_id)
        FROM (SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
              FROM {{order_fact}} WHERE customer_unique_id IS NOT NULL)
        GROUP BY CUBE (month, customer_state)
    """
    exact = [
        tuple(row.values())
        for row in sql_records(data_dirs[data], expand_sql_references(sql))
    ]
    results_df = analysis.approx_customer_counts(spark, data_dirs[data])
    estimates = index_by_key(results_df, "grain", "month_start", "customer_state")
    assert len(estimates) == len(exact)
    for *group_key, row_count, customer_count in exact:
        estimate = estimates[tuple(group_key)]
        assert estimate["fact_rows"] == row_count
        assert estimate["customers"] == pytest.approx(customer_count, rel=0.05, abs=2)


@on_large_and_dirty_data
def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dirs, data):
    sql = """
        SELECT customer_state, measure, list(value::DOUBLE ORDER BY value) AS ascending
        FROM (FROM {{fact_orders}} WHERE order_status = 'delivered')
        UNPIVOT (value FOR measure IN (payment_value, freight_value, delivery_days)) GROUP BY ALL
    """
    groups = sql_records(data_dirs[data], expand_sql_references(sql))
    results_df = analysis.approx_order_percentiles(spark, data_dirs[data])
    estimates = index_by_key(results_df, "customer_state", "measure")
    assert len(estimates) == len(groups)
    for state, measure, values in map(dict.values, groups):
        estimate = estimates[state, measure]
        tolerance = 0.005 * len(values) + 1
        assert estimate["value_count"] == len(values)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            rank = quantile * len(values)
            assert (
                estimate[name]
                in values[
                    max(math.ceil(rank - tolerance) - 1, 0) : int(rank + tolerance)
                ]
            )


@on_large_and_dirty_data
def test_approximate_rfm_scores_match_quintiles_within_tolerance(
    spark, data_dirs, data
):
    results_df = analysis.approx_rfm_scores(spark, data_dirs[data])
    metric_by_score = {
        "r_score": "recency_days",
        "f_score": "frequency",
        "m_score": "monetary_value",
    }
    metrics = sql_records(data_dirs[data], load_sql("customer_metrics"))
    assert_same_records(collect_records(results_df.drop(*metric_by_score)), metrics)
    rows = collect_records(results_df)
    for score, metric in metric_by_score.items():
        assert all((row[score] is None) == (row[metric] is None) for row in rows)
        pairs = sorted(
            (row[metric], row[score]) for row in rows if row[metric] is not None
        )
        values, quintiles = zip(*pairs)
        assert list(quintiles) == sorted(quintiles) and len(set(pairs)) == len(
            set(values)
        )
        quintile_size = len(values) / 5
        tolerance = 0.01 * len(values) + 1
        for value, quintile in set(pairs):
            rank = bisect.bisect_left(values, value)
            assert (
                (quintile - 1) * quintile_size - tolerance
                <= rank
                <= quintile * quintile_size + tolerance
            )


@on_large_and_dirty_data
def test_bootstrap_intervals_match_normal_approximation_for_large_samples(
    spark, data_dirs, data
):
    sql = "FROM {{arm_moments}} WHERE measure = 'payment_value' AND least(nc, nt) > 1"
    moments = sql_records(data_dirs[data], expand_sql_references(sql))
    results_df = experiments.bootstrap_order_value_interval(spark, data_dirs[data])
    intervals = index_by_key(results_df, "experiment_name")
    assert len(intervals) == len(moments)
    for stats in moments:
        interval = intervals[stats["experiment_name"]]
        difference = stats["mt"] - stats["mc"]
        assert (interval["control_users"], interval["treatment_users"]) == (
            stats["nc"],
            stats["nt"],
        )
        assert interval["difference"] == pytest.approx(difference)
        assert interval["ci_low"] <= interval["ci_high"]
        if min(stats["nc"], stats["nt"]) >= 200:
            std_error = math.sqrt(stats["vc"] / stats["nc"] + stats["vt"] / stats["nt"])
            assert interval["ci_low"] == pytest.approx(
                difference - 1.96 * std_error, abs=std_error / 2
            )
            assert interval["ci_high"] == pytest.approx(
                difference + 1.96 * std_error, abs=std_error / 2
            )


def test_bootstrap_does_not_depend_on_partitioning(spark, data_dirs):
    baseline = collect_records(
        experiments.bootstrap_order_value_interval(spark, data_dirs["sf0.01"])
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "13"}):
        repartitioned = collect_records(
            experiments.bootstrap_order_value_interval(spark, data_dirs["sf0.01"])
        )
    assert_same_records(repartitioned, baseline)


def test_bootstrap_of_two_rows_spans_every_possible_resample(spark):
    rows = [("tiny", "control", 5.0)] * 2 + [
        ("tiny", "treatment", value) for value in (0.0, 20.0)
    ]
    exposures_df = spark.createDataFrame(
        rows, ["experiment_name", "variant", "payment_value"]
    )
    (interval,) = bootstrap_interval(exposures_df).collect()
    assert (interval.ci_low, interval.difference, interval.ci_high) == (-5, 5, 15)
