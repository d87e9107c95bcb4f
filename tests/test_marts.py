"""Test order fact, mart and measure business rules on inputs small enough to verify by hand."""

from datetime import date

import pytest

from tests.comparison import index_by_key, collect_records
from tests.made_up import (
    make_dataframe,
    order,
    make_valid_sources,
    make_source_dataframes,
)
from tillhouse.operators import facts, measures, sales, segments, sellers
from tillhouse.operators.tables import ShopTables
from tillhouse.queries import reporting
from tillhouse.sources.schemas import ORDER_FACT


def make_shop_tables(spark, **rows):
    return ShopTables.deduplicated(make_source_dataframes(spark, **rows))


def make_order_fact(spark, *rows):
    """Build an order fact DataFrame, defaulting to delivered orders, distinct customers and zero amounts."""
    defaults = {"order_status": "delivered", **dict.fromkeys(facts.FACT_AMOUNTS, 0)}
    ids = [
        {"order_id": f"o{n}", "customer_unique_id": f"u{n}"} for n in range(len(rows))
    ]
    return make_dataframe(
        spark, ORDER_FACT, [defaults | row_ids | row for row_ids, row in zip(ids, rows)]
    )


def make_purchase(purchased_at, **columns):
    return {"order_purchase_timestamp": purchased_at, **columns}


def test_order_fact_child_joins_do_not_fan_out(spark):
    tables = make_shop_tables(
        spark,
        shop_orders=[order("a")] * 2,
        order_items=[
            {"order_id": "a", "price": price, "seller_id": "s"}
            for price in (10, 20, 20)
        ],
        payments=[
            {"order_id": "a", "payment_value": value, "payment_type": payment_type}
            for value, payment_type in (
                (5, "voucher"),
                (27, "credit_card"),
                (1, "voucher"),
            )
        ],
        reviews=[{"order_id": "a", "review_score": score} for score in (3, 4, None)],
    )
    (row,) = facts.order_fact(tables).collect()
    assert (row.item_revenue, row.payment_value, row.review_score) == (30, 33, 3.5)
    assert (row.item_count, row.distinct_products, row.seller_count) == (2, 0, 1)
    assert row.payment_types == "credit_card,voucher"


def test_order_fact_defaults_for_orders_without_child_rows(spark):
    tables = make_shop_tables(
        spark, shop_orders=[order("bare"), order("odd")], payments=[{"order_id": "odd"}]
    )
    fact_by_id = index_by_key(facts.order_fact(tables), "order_id")
    assert [
        fact_by_id["bare"][name] for name in (*facts.FACT_AMOUNTS, "item_count")
    ] == [0] * 4
    assert (
        fact_by_id["bare"]["payment_types"],
        fact_by_id["odd"]["payment_types"],
    ) == (None, "")
    compact_row = index_by_key(facts.build_compact_order_fact(tables), "order_id")[
        "bare"
    ]
    assert (
        compact_row["item_revenue"],
        compact_row["item_count"],
        compact_row["seller_count"],
    ) == (0, None, None)


def test_on_time_flag_uses_timestamps_and_delivery_days_uses_dates(spark):
    def make_delivery(order_id, delivered_at, estimated_at="2024-01-10"):
        timestamps = {
            "order_delivered_customer_date": delivered_at,
            "order_estimated_delivery_date": estimated_at,
        }
        return order(order_id, "2024-01-09 23:59", **timestamps)

    orders = [
        make_delivery("midnight", "2024-01-10"),
        make_delivery("noon", "2024-01-10 12:00"),
        make_delivery("never", None),
        make_delivery("unpromised", "2024-01-07", None),
    ]
    rows = facts.order_fact(make_shop_tables(spark, shop_orders=orders)).collect()
    assert {
        row.order_id: (row.delivered_on_time, row.delivery_days) for row in rows
    } == {
        "midnight": (1, 1),
        "noon": (0, 1),
        "never": (None, None),
        "unpromised": (0, -2),
    }


def test_daily_mart_counts_unpaid_orders_and_rounds_half_cents_up(spark):
    fact_df = make_order_fact(
        spark,
        make_purchase("2024-01-01", payment_value="2.01"),
        make_purchase("2024-01-01 23:59:59"),
        make_purchase("2024-01-01", payment_value=99, order_status="Delivered"),
    )
    (daily_kpis,) = sales.daily_sales_kpis(fact_df).collect()
    assert (
        daily_kpis.orders,
        daily_kpis.average_order_value,
        daily_kpis.freight_share,
    ) == (2, 1.01, None)


def test_period_rate_denominator_includes_days_with_null_rate(spark):
    fact_df = make_order_fact(
        spark,
        make_purchase("2024-01-01", delivered_on_time=1),
        make_purchase("2024-01-02"),
        make_purchase(None),
    )
    periods = {"all": (None, None), "none": (date(2020, 1, 1), date(2020, 1, 2))}
    period_kpis = index_by_key(
        sales.period_kpis(sales.daily_sales_kpis(fact_df), periods), "period"
    )
    assert (period_kpis["all"]["orders"], period_kpis["all"]["on_time_rate"]) == (
        2,
        0.5,
    )
    assert (
        period_kpis["none"]["average_order_value"],
        period_kpis["none"]["on_time_rate"],
    ) == (0, None)


def test_month_over_month_growth_includes_months_without_orders(spark):
    fact_df = make_order_fact(
        spark,
        make_purchase("2024-01-31", payment_value=100),
        make_purchase("2024-03-01", payment_value=50),
    )
    months = (
        measures.revenue_month_over_month(fact_df, {"total": ()})
        .orderBy("month_start")
        .collect()
    )
    assert [(row.revenue, row.growth) for row in months] == [
        (100, None),
        (0, -1),
        (50, None),
    ]


def test_measures_ignore_nulls_unless_configured_to_count_them(spark):
    fact_df = make_order_fact(
        spark,
        {"review_score": 5.0},
        {"review_score": 3.5},
        {"customer_unique_id": None},
    )
    total = measures.evaluate_measures(fact_df).first()
    assert (total.positive_review_rate, total.customers) == (0.5, 2)
    measures_with_unknown = measures.fact_measures(count_unknown_customer=True)
    assert (
        measures.evaluate_measures(fact_df, measures=measures_with_unknown)
        .first()
        .customers
        == 3
    )


def test_seller_performance_includes_all_order_statuses(spark):
    tables = make_shop_tables(
        spark, **make_valid_sources([order("a"), order("b", order_status="canceled")])
    )
    (seller,) = sellers.seller_performance(tables).collect()
    assert (seller.orders, seller.item_revenue, seller.average_review_score) == (
        2,
        20,
        4,
    )


@pytest.mark.parametrize(
    ("recent_scores_high", "scores"), [(False, "12345"), (True, "54321")]
)
def test_recency_score_direction_is_configurable(spark, recent_scores_high, scores):
    anonymous_order = make_purchase("2024-01-31", customer_unique_id=None)
    fact_df = make_order_fact(
        spark,
        anonymous_order,
        *[make_purchase(f"2024-01-{day}") for day in (30, 25, 20, 15, 10)],
    )
    rows = (
        segments.customer_rfm(fact_df, recent_scores_high)
        .orderBy("recency_days")
        .collect()
    )
    assert [row.recency_days for row in rows] == [1, 6, 11, 16, 21]
    assert "".join(str(row.r_score) for row in rows) == scores


def test_rfm_quintiles_break_ties_by_customer_id(spark):
    rfm_df = segments.customer_rfm(
        make_order_fact(spark, *[make_purchase("2024-01-01")] * 7)
    )
    rows = rfm_df.orderBy("customer_unique_id").collect()
    assert [row.rfm_code for row in rows] == [
        "511",
        "511",
        "422",
        "422",
        "333",
        "244",
        "155",
    ]
    assert [row.segment for row in rows] == ["Promising"] * 4 + [
        "Loyal",
        "At Risk",
        "At Risk",
    ]


def test_reports_have_expected_sort_order(spark, data_dirs, tmp_path):
    data_dir = data_dirs["unruly"]
    revenues = [
        row["item_revenue"]
        for row in collect_records(reporting.sellers_by_revenue(spark, data_dir))
    ]
    assert revenues == sorted(revenues, reverse=True)
    order_dates = [
        row["order_date"]
        for row in collect_records(reporting.daily_trend(spark, data_dir))
    ]
    assert order_dates == sorted(order_dates)
    reporting.kpi_extract(spark, data_dir, str(tmp_path))
    (extract_path,) = tmp_path.rglob("*.csv")
    first_column = [
        line.partition(",")[0] for line in extract_path.read_text().splitlines()
    ]
    assert first_column == ["order_date", "", *map(str, order_dates)]
