import pytest
from pyspark.sql import functions as F

from tests.comparison import index_by_key, collect_records
from tests.made_up import (
    make_dataframe,
    order,
    make_valid_sources,
    make_source_dataframes,
)
from tillhouse.operators import landing
from tillhouse.operators.facts import order_fact
from tillhouse.operators.quality import checks, contracts, gate
from tillhouse.operators.tables import ShopTables
from tillhouse.sources.schemas import LANDED_FILES, REVIEWS


def gate_failures(spark, source_rows):
    """Return the observed value of each failed quality gate check, keyed by check name."""
    tables = ShopTables.deduplicated(make_source_dataframes(spark, **source_rows))
    report = gate.evaluate_gate(tables, order_fact(tables)).first()
    failures = {
        check.name: check.observed for check in report.checks if check.status == "FAIL"
    }
    assert report.status == ("FAIL" if failures else "PASS")
    return failures


def make_sources_with_orders(order_count):
    return make_valid_sources([order(str(n)) for n in range(order_count)])


def test_gate_fails_without_orders(spark):
    assert gate_failures(spark, {}) == {"source_order_count": 0}


def test_gate_allows_exact_duplicate_customers_but_fails_on_conflicts(spark):
    source_rows = make_sources_with_orders(8)
    customer = source_rows["customers"][0]
    source_rows["customers"].append(customer)
    assert gate_failures(spark, source_rows) == {}
    source_rows["customers"] += [
        customer | {"customer_city": city} for city in ("bera", "cora")
    ]
    assert gate_failures(spark, source_rows) == {
        "fact_matches_orders": 10,
        "duplicate_order_rate": 0.1,
    }


@pytest.mark.parametrize(
    ("rebate", "failures"), [(-10, {}), (-11, {"negative_amount_rate": 0.25})]
)
def test_negative_amount_check_fails_only_on_negative_order_total(
    spark, rebate, failures
):
    source_rows = make_sources_with_orders(4)
    source_rows["order_items"].append({"order_id": "0", "price": rebate})
    assert gate_failures(spark, source_rows) == failures


@pytest.mark.parametrize(
    ("missing", "failures"), [(1, {}), (2, {"missing_customer_rate": 0.002})]
)
def test_gate_allows_one_missing_customer_per_thousand_orders(spark, missing, failures):
    source_rows = make_sources_with_orders(1000)
    del source_rows["customers"][:missing]
    assert gate_failures(spark, source_rows) == failures


def test_rate_is_compared_to_threshold_before_rounding(spark):
    rate_check = checks.rate_at_most("rare", F.count("*"), F.lit(10**9), maximum=0.0)
    (result,) = checks.run_checks(spark.range(1), [rate_check]).first().checks
    assert tuple(result) == ("rare", "FAIL", 0.0, "<= 0.0")


def test_report_without_checks_passes(spark):
    assert tuple(checks.run_checks(spark.range(3), []).first()) == ("PASS", [])


def test_missing_required_column_counts_as_all_null(spark):
    products_df = spark.createDataFrame([("p",), ("",)], "product_id string")
    report = index_by_key(
        contracts.build_column_report({"products": products_df}), "column_name"
    )
    missing_column = report["product_category_name"]
    assert (
        missing_column["present"],
        missing_column["null_count"],
        missing_column["status"],
    ) == (False, 2, "FAIL")
    assert report["product_id"]["status"] == "PASS"


def make_review_files(spark, *csv_texts):
    rows = [
        {"file_id": n, "source_name": "reviews", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    return make_dataframe(spark, LANDED_FILES, rows)


def test_malformed_quoting_does_not_affect_other_files(spark):
    # Synthetic files; all but the first are intentionally malformed.
    files_df = make_review_files(
        spark,
        'Review_Comment_Message, REVIEW_ID ,review_id\r\n\r\n"a,""b""\n\nc\\",007,ignored',
        'review_id,order_id\n"never closed,x\nnext,y\n',
        'review_id,order_id\n5" nail,"x"y\n"',
    )
    rows = collect_records(landing.parse_files(files_df, REVIEWS))
    (valid_row,) = [row for row in rows if row["file_id"] == 0]
    assert (valid_row["review_id"], valid_row["review_comment_message"]) == (
        "007",
        'a,"b"\n\nc\\',
    )
    assert {row["file_id"] for row in rows} == {0, 1, 2}


def test_header_check_reports_missing_and_duplicate_columns(spark):
    headers = ['"REVIEW_SCORE", order_id ,review_id,,,x', "order_id,b,B,a,a,a\n1", ""]
    results = (
        landing.check_headers(make_review_files(spark, *headers))
        .orderBy("file_id")
        .collect()
    )
    assert [
        (row.missing_columns, row.repeated_columns, row.verdict) for row in results
    ] == [
        ("", "", "accepted"),
        ("review_id,review_score", "a,b", "quarantined"),
        ("order_id,review_id,review_score", "", "quarantined"),
    ]
