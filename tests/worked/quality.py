"""Quality checks, on a shop in which every order has a flaw of its own."""

from datetime import date

from tests.made_up import order, make_valid_sources
from tests.worked import Example


def _make_invalid_sources() -> dict[str, list[dict]]:
    names = ("twin", "nameless", "refund", "unpaid", "extra", "empty")
    shop = make_valid_sources([order("fine", "2024-02-10"), *map(order, names)])
    customers, items, payments = (
        shop[table] for table in ("customers", "order_items", "payments")
    )
    shop["shop_orders"][-1]["order_status"] = "Lost"
    return shop | {
        "customers": [
            *customers[:2],
            *customers[3:],
            customers[1] | {"customer_city": "bora"},
        ],
        "order_items": [
            *items[:-1],
            items[0],
            items[0] | {"order_id": "orphan", "seller_id": "t"},
        ],
        "payments": [
            *payments[:3],
            payments[3] | {"payment_value": -3},
            payments[5],
            payments[5] | {"payment_type": None, "payment_value": 5},
        ],
    }


INVALID_SOURCES = _make_invalid_sources()
JANUARY = date(2024, 1, 1)

EXAMPLES = [
    Example(
        "gate_offending_orders",
        INVALID_SOURCES,
        [
            ("twin", "u-twin", "alba", 10, 2, 12, True, False, False),
            ("twin", "u-twin", "bora", 10, 2, 12, True, False, False),
            ("nameless", None, None, 10, 2, 12, False, False, True),
            ("refund", "u-refund", "alba", 10, 2, -3, False, True, False),
        ],
    ),
    Example(
        "partition_health",
        INVALID_SOURCES,
        [
            ("2024-01", 6, 7, 1 / 7, 1 / 7, 1 / 7, "FAIL"),
            ("2024-02", 1, 1, 0, 0, 0, "PASS"),
        ],
    ),
    Example(
        "revenue_reconciliation",
        INVALID_SOURCES,
        [
            ("item_revenue", 80, 70, 10, 70, 70, 10, 70),
            ("freight_value", 16, 14, 2, 14, 14, 2, 14),
            ("payment_value", 50, 50, 0, 62, 62, 12, None),
        ],
    ),
    Example(
        "payment_gaps",
        INVALID_SOURCES,
        [
            (date(2024, 2, 1), "settled", 1, 12, 12, 0),
            (JANUARY, "settled", 3, 36, 36, 0),
            (JANUARY, "underpaid", 1, 12, -3, -15),
            (JANUARY, "unpaid", 1, 12, 0, -12),
            (JANUARY, "overpaid", 1, 12, 17, 5),
            (JANUARY, "no_items", 1, 0, 0, 0),
        ],
    ),
    Example(
        "contract_primary_keys",
        INVALID_SOURCES | {"reviews": [{"order_id": "fine"}]},
        [
            ("shop_orders", 7, 0, 0, 0, 0, "PASS"),
            ("order_items", 7, 1, 0, 0, 0, "PASS"),
            ("payments", 6, 0, 0, 1, 1 / 6, "FAIL"),
            ("customers", 7, 0, 0, 1, 1 / 7, "FAIL"),
            ("products", 1, 0, 0, 0, 0, "PASS"),
            ("reviews", 1, 0, 1, 0, 0, "FAIL"),
        ],
    ),
    Example(
        "contract_allowed_status",
        INVALID_SOURCES,
        [("delivered", True, 6, 6 / 7), ("Lost", False, 1, 1 / 7)],
    ),
    Example(
        "duplicate_key_list",
        INVALID_SOURCES,
        [
            ("order_items", "fine", 1, 2, 1, False),
            ("payments", "extra", 1, 2, 2, True),
            ("customers", "c-twin", None, 2, 2, True),
        ],
    ),
    Example(
        "orphan_keys",
        INVALID_SOURCES,
        [
            ("shop_orders", "customer_id", "c-nameless", 1),
            ("order_items", "order_id", "orphan", 1),
            ("order_items", "seller_id", "t", 1),
        ],
    ),
    Example(
        "quarantine_rows",
        INVALID_SOURCES,
        [
            ("shop_orders", "empty", None, "bad_status"),
            ("payments", "refund", 1, "negative_amount"),
            ("payments", "extra", 1, "duplicate_key"),
            ("payments", "extra", 1, "missing_value,duplicate_key"),
        ],
    ),
    Example(
        "order_timeline_checks",
        {
            "shop_orders": [
                order("same day", order_estimated_delivery_date="2024-01-10"),
                order("early approval", order_approved_at="2024-01-10 08:59"),
                order(
                    "early",
                    order_delivered_carrier_date="2024-01-11",
                    order_delivered_customer_date="2024-01-09",
                ),
                order(
                    "canceled",
                    order_status="canceled",
                    order_delivered_customer_date="2024-01-12",
                ),
            ]
        },
        [
            ("approved_before_purchase", "FAIL", 0.25, "<= 0.001"),
            ("handed_over_before_purchase", "PASS", 0, "<= 0.001"),
            ("delivered_before_purchase", "FAIL", 0.25, "<= 0.001"),
            ("delivered_before_handover", "FAIL", 0.25, "<= 0.001"),
            ("promised_before_purchase", "PASS", 0, "<= 0.001"),
            ("delivered_without_time", "FAIL", 0.5, "<= 0.001"),
            ("canceled_with_delivery", "FAIL", 0.25, "<= 0.001"),
        ],
    ),
]
