from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from tests.comparison import assert_same_records, index_by_key, collect_records
from tests.made_up import write_tables
from tests.worked import Example, experiments, landing, quality, reports
from tillhouse.cli import QUERIES

EXAMPLES = {
    example.query: example
    for module in (experiments, quality, landing, reports)
    for example in module.EXAMPLES
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    """Yield a future per selected example. Queries run concurrently because a single one leaves cores idle."""

    def run_example(example: Example, data_dir) -> list[tuple]:
        result_df = QUERIES[example.query](
            spark.newSession(), write_tables(data_dir, example.tables)
        )
        return [
            tuple(row.values())
            for row in collect_records(result_df.filter(example.where))
        ]

    selected_items = [
        item
        for item in request.session.items
        if item.function is test_query_gives_the_rows_worked_out
    ]
    pool = ThreadPoolExecutor(4)
    query_names = [item.callspec.params["name"] for item in selected_items]
    yield {
        name: pool.submit(run_example, EXAMPLES[name], tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


def normalize_rows(rows: list[tuple]) -> list[tuple]:
    def normalize_value(value):
        return (
            round(float(value), 9) + 0
            if type(value) in (int, float, Decimal)
            else value
        )

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_gives_the_rows_worked_out(results, name):
    assert normalize_rows(results[name].result()) == normalize_rows(
        EXAMPLES[name].expected
    )


def test_accepted_and_quarantined_rows_match_deduplicated_input(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", quality.INVALID_SOURCES)
    QUERIES["quarantine_rows"](spark, data_dir, str(tmp_path / "lake"))
    for table in ("shop_orders", "order_items", "payments"):
        expected_df = spark.read.parquet(f"{data_dir}/{table}.parquet").distinct()
        screened_df = spark.read.parquet(f"{tmp_path}/lake/screened/{table}")
        assert_same_records(
            collect_records(screened_df.select(expected_df.columns)),
            collect_records(expected_df),
        )
        assert screened_df.filter("(verdict = 'accepted') <> (reasons = '')").isEmpty()


def test_rejected_delivery_persists_raw_csv_and_checks_but_skips_gold(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {"landed_files": landing.DELIVERIES})
    lake_dir = tmp_path / "lake"
    for query in ("landed_drops_publish", "file_contract_quarantine"):
        QUERIES[query](spark, data_dir, str(lake_dir))

    def read_sorted_rows(table: str, *columns: str) -> list[tuple]:
        return sorted(
            map(
                tuple,
                spark.read.parquet(str(lake_dir / table)).select(*columns).collect(),
            )
        )

    expected_quarantined = [
        ("product_id\n", "product_category_name"),
        ("review_id\n", "order_id,review_score"),
    ]
    assert (
        read_sorted_rows("quarantine/landed_files", "csv_text", "missing_columns")
        == expected_quarantined
    )
    assert (
        read_sorted_rows(
            "screened/landed_files/verdict=quarantined", "csv_text", "missing_columns"
        )[:2]
        == expected_quarantined
    )
    assert read_sorted_rows("silver/shop_orders", "drop_id", "order_id") == [
        (1, "o"),
        (4, "o"),
    ]
    assert read_sorted_rows("reports/drop_checks", "drop_id") == [(1,)] * 5 + [(4,)] * 5
    assert read_sorted_rows(
        "gold/fact_orders", "drop_id", "order_id", "purchase_month"
    ) == [(1, "o", 1)]
    expected_write_order = [
        "reports/drop_verdicts/_SUCCESS",
        "gold/fact_orders/_SUCCESS",
        "state/last_success.json",
    ]
    assert expected_write_order == sorted(
        expected_write_order, key=lambda path: (lake_dir / path).stat().st_mtime_ns
    )


def test_experiment_readout_writes_metrics_as_csv(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"exposures": experiments.CUMULATIVE_EXPOSURES}
    )
    QUERIES["experiment_readout"](spark, data_dir, str(tmp_path / "lake"))
    metrics_df = spark.read.csv(
        f"{tmp_path}/lake/gold/experiment_readouts/metrics", header=True
    )
    metrics_row = index_by_key(metrics_df, "experiment_name")["e"]
    assert [
        metrics_row[column]
        for column in ("control_rate", "treatment_rate", "significant")
    ] == ["0.25", "0.75", "true"]
