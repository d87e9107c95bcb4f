"""Reporting test cases, using seven fully paid, single-item orders with no freight."""

from datetime import date, datetime, timedelta

from tests.made_up import utc_timestamp, order, make_valid_sources
from tests.worked import Example

# Order ID, unique customer ID, city, purchase date, seller ID, price, days late (vs. a 5-day estimate), review score.
_SALES = [
    ("a", "ann", "alba", "2023-12-30", "s", 10, -1, 5),
    ("b", "bob", "alba", "2024-01-01", "s", 20, 2, 1),
    ("c", "cat", "bora", "2024-01-01", "t", 40, -1, 4),
    ("d", "ann", "alba", "2024-01-03", "s", 30, 2, None),
    ("e", "dan", "bora", "2024-08-01", "t", 50, 0, 3),
    ("f", "eve", "cima", "2024-08-03", "u", 60, 0, 5),
    ("canceled", "eve", "cima", "2024-01-01", "u", 90, None, None),
]


def _make_source_rows() -> dict[str, list[dict]]:
    sources = make_valid_sources([order(sale[0], sale[3]) for sale in _SALES])
    for i, (
        _,
        customer_unique_id,
        city,
        purchase_date,
        seller_id,
        price,
        days_late,
        score,
    ) in enumerate(_SALES):
        estimated_at = utc_timestamp(purchase_date) + timedelta(days=5)
        sources["shop_orders"][i] |= {
            "order_status": "canceled" if days_late is None else "delivered",
            "order_estimated_delivery_date": estimated_at,
            "order_delivered_customer_date": (
                None if days_late is None else estimated_at + timedelta(days=days_late)
            ),
        }
        sources["customers"][i] |= {
            "customer_unique_id": customer_unique_id,
            "customer_city": city,
        }
        sources["order_items"][i] |= {
            "seller_id": seller_id,
            "price": price,
            "freight_value": 0,
        }
        sources["payments"][i]["payment_value"] = price
        sources["reviews"][i]["review_score"] = score
    sources["sellers"].append(
        {"seller_id": "t", "seller_city": "bora", "seller_state": "QB"}
    )
    return sources


SOURCE_ROWS = _make_source_rows()
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
AUGUST = date(2024, 8, 1)

EXAMPLES = [
    Example(
        "daily_kpis_compact",
        SOURCE_ROWS,
        [
            (JANUARY, 2, 2, 60, 30, 0.5, 5.5, 2.5),
            (date(2024, 1, 3), 1, 1, 30, 30, 0, 7, None),
        ],
        "month(order_date) = 1",
    ),
    Example(
        "reporting_fact",
        SOURCE_ROWS,
        [
            (
                "b",
                "bob",
                "alba",
                "QB",
                "delivered",
                datetime(2024, 1, 1),
                None,
                datetime(2024, 1, 8),
            )
            + (
                datetime(2024, 1, 6),
                2024,
                1,
                20,
                0,
                20,
                1,
                1,
                1,
                None,
                "wallet",
                1,
                0,
                7,
                JANUARY,
            )
        ],
        "order_id = 'b'",
    ),
    Example(
        "calendar_daily_trend",
        SOURCE_ROWS,
        [
            (date(2023, 12, 30), 1, 10, 1, 10, 5, 4),
            (date(2023, 12, 31), 0, 0, 0, 0, None, None),
            (JANUARY, 3, 150, 2, 60, 2.5, 5.5),
        ],
        "calendar_date <= '2024-01-01'",
    ),
    Example(
        "top_sellers",
        SOURCE_ROWS,
        [
            (1, "u", None, None, 150, 5),
            (2, "t", "bora", "QB", 90, 3.5),
            (3, "s", "alba", "QB", 60, 3),
        ],
    ),
    Example(
        "seller_state_summary",
        SOURCE_ROWS,
        [("QB", 2, 150, 0, 3.25, 1), (None, 1, 150, 0, 5, None)],
    ),
    Example(
        "sliced_measures",
        SOURCE_ROWS,
        [
            ("state_status", "QB", "delivered", 200, 5, 5, 40, 40, 0, 0.6, 3.25, 0.5),
            ("state_status", "QB", "canceled", 90, 1, 1, 90, 90, 0, None, None, None),
            ("status", None, "delivered", 200, 5, 5, 40, 40, 0, 0.6, 3.25, 0.5),
            ("status", None, "canceled", 90, 1, 1, 90, 90, 0, None, None, None),
            ("state", "QB", None, 290, 6, 5, 290 / 6, 58, 0, 0.6, 3.25, 0.5),
            ("total", None, None, 290, 6, 5, 290 / 6, 58, 0, 0.6, 3.25, 0.5),
        ],
    ),
    Example(
        "category_performance",
        SOURCE_ROWS,
        [
            ("lamps", DECEMBER, 1, 10, None, 0, 0),
            ("lamps", JANUARY, 3, 90, 8, 2 / 3, 0.5),
            ("lamps", AUGUST, 2, 110, None, 0, 0),
        ],
    ),
    Example(
        "seller_monthly_performance",
        SOURCE_ROWS,
        [
            ("s", DECEMBER, 1, 10, None, 0, 0),
            ("s", JANUARY, 2, 50, 4, 1, 1),
            ("t", JANUARY, 1, 40, None, 0, 0),
            ("t", AUGUST, 1, 50, None, 0, 0),
            ("u", AUGUST, 1, 60, None, 0, 0),
        ],
    ),
    Example(
        "top_growing_sellers",
        SOURCE_ROWS,
        [
            ("lamps", 1, "t", 0, 90, 90, 190),
            ("lamps", 2, "u", 0, 60, 60, 190),
            ("lamps", 3, "s", 10, 50, 40, 190),
        ],
    ),
    Example(
        "lateness_review_impact",
        SOURCE_ROWS,
        [(-1, 2, 2, 4.5, 1), (0, 2, 2, 4, 0.5), (2, 2, 1, 1, 0)],
    ),
    Example(
        "customer_geography",
        SOURCE_ROWS,
        [
            ("QB", "cima", 2, 1, 1, 150, 0.5, 1, 1),
            ("QB", "bora", 2, 2, 0, 90, 0.3, 2, 1),
            ("QB", "alba", 3, 2, 1, 60, 0.2, 3, 1 / 3),
        ],
    ),
    Example(
        "segment_distribution",
        # (Recency, frequency) scores: bob (5, 1), cat (4, 2), ann (3, 5), dan (2, 3), eve (1, 4).
        SOURCE_ROWS,
        [
            ("Promising", 2, 0.4, 60, 30, 1, 215),
            ("Loyal", 1, 0.2, 40, 40, 2, 213),
            ("At Risk", 2, 0.4, 110, 55, 1, 1),
        ],
    ),
    Example(
        "segment_migration",
        # (Recency, frequency) scores before July: bob (5, 1), cat (4, 2), ann (3, 3).
        SOURCE_ROWS,
        [
            ("Promising", "Promising", 2, 0),
            ("Loyal", "Loyal", 1, 0),
            ("New", "At Risk", 2, 110),
        ],
    ),
    Example(
        "cohort_retention",
        SOURCE_ROWS,
        [
            (DECEMBER, 0, 1, 10, 1),
            (DECEMBER, 1, 1, 30, 1),
            (JANUARY, 0, 2, 60, 1),
            (AUGUST, 0, 2, 110, 1),
        ],
    ),
    Example(
        "star_schema_build",
        SOURCE_ROWS,
        [
            (DECEMBER, "QB", "lamps", "Loyal", 1, 1, 1, 10, 0),
            (JANUARY, "QB", "lamps", "Loyal", 1, 1, 1, 30, 0),
            (JANUARY, "QB", "lamps", "Promising", 2, 2, 2, 60, 0),
            (JANUARY, "unknown", "lamps", "At Risk", 1, 1, 1, 90, 0),
            (AUGUST, "QB", "lamps", "At Risk", 1, 1, 1, 50, 0),
            (AUGUST, "unknown", "lamps", "At Risk", 1, 1, 1, 60, 0),
        ],
    ),
    Example(
        "dashboard_from_gold",
        SOURCE_ROWS,
        [
            ("quarter", "cards", "total", "revenue", 110, None),
            ("quarter", "trend", "2024-08-01", "revenue", 50, None),
            ("quarter", "trend", "2024-08-03", "revenue", 60, None),
            ("quarter", "sellers", "1", "item_revenue", 150, "u"),
            ("quarter", "sellers", "2", "item_revenue", 90, "t"),
            ("quarter", "sellers", "3", "item_revenue", 60, "s"),
        ],
        "period = 'quarter' AND metric LIKE '%revenue'",
    ),
]
