"""Test that approximate and model queries return no rows for empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import collect_records
from tillhouse.cli import QUERIES

# These queries have no exact SQL reference result. test_estimates.py and test_models.py cover them.
APPROXIMATE_QUERIES = {
    "approx_customer_counts",
    "approx_order_percentiles",
    "approx_rfm_scores",
    "bootstrap_order_value_interval",
    "conversion_model",
    "customer_clusters",
    "delay_attribution",
    "late_delivery_model",
    "poor_review_model",
}


@pytest.fixture(scope="module")
def results(spark, data_dirs, request):
    """Yield result futures for the selected tests, run concurrently since a single query leaves cores idle."""

    def run_query(name, data):
        return collect_records(QUERIES[name](spark.newSession(), data_dirs[data]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_queries_return_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result() == []
