"""Landed files and the change feed. The corruption in them is made up."""

from datetime import datetime
from itertools import count

from tests.made_up import make_order_change, order
from tests.worked import Example

_FILE_IDS = count(100)
LANDED_AT = datetime(2024, 5, 1)

_PAYMENT_HEADER = "order_id,payment_sequential,payment_type,payment_value\n"
_VALID_FILES = {
    "shop_orders": "order_id,customer_id,order_status,order_purchase_timestamp\n"
    + "o,c,delivered,2024-01-10\n" * 2,
    "order_items": "order_id,order_item_id,product_id,seller_id,price,freight_value\no,1,p,s,10.50,free\n",
    "payments": _PAYMENT_HEADER + "o,1,wallet,12\n",
    "customers": "customer_id,customer_unique_id,customer_city,customer_state\nc,u,alba,QB\n",
    "products": "product_id,product_category_name\n",
    "reviews": "review_id,order_id,review_score\n",
    "sellers": "",
    "category_translation": "",
}


def make_landed_file(source: str, text: str, **columns) -> dict:
    named = {"file_id": next(_FILE_IDS), "drop_id": 1, "source_name": source}
    return {**named, "landed_at": "2024-05-01", "csv_text": text, **columns}


def make_delivery(drop_id: int, **replaced: str | None) -> list[dict]:
    files = _VALID_FILES | replaced
    return [
        make_landed_file(source, text, drop_id=drop_id)
        for source, text in files.items()
        if text is not None
    ]


DELIVERIES = [
    *make_delivery(1),
    make_landed_file("payments", "superseded", drop_id=1, landed_at="2024-04-30"),
    *make_delivery(2, sellers=None, payments=None, Sellers=""),
    *make_delivery(3, reviews="review_id\n", products="product_id\n"),
    *make_delivery(
        4,
        payments=_PAYMENT_HEADER + "o,1,wallet,-1\n",
        customers=_VALID_FILES["customers"] + "c,v,,\n",
    ),
]

CHANGE_FEED_TABLES = {
    "shop_orders": [
        order("gone", "2023-01-05"),
        order("moved"),
        order("same", "2024-02-01"),
        order("quiet"),
    ],
    "order_changes": [
        make_order_change(1, {"order_id": "gone"}, "delete"),
        make_order_change(2, order("moved", "2024-03-01")),
        make_order_change(3, order("same", "2024-02-01")),
    ],
}


def minute(number: int) -> datetime:
    return datetime(2025, 1, 1, 0, number)


EXAMPLES = [
    Example(
        "bronze_orders_ingest",
        {
            "landed_files": [
                make_landed_file(
                    "shop_orders",
                    '\ufeffORDER_APPROVED_AT, order_id\r\n2023-02-29,"0,7"\r\n2024-05-01',
                    file_id=1,
                )
            ]
        },
        [
            (1, "0,7", *[None] * 7, 1, False),
            (1, *[None] * 4, LANDED_AT, None, None, None, 0, True),
        ],
    ),
    Example(
        "csv_type_drift",
        {
            "landed_files": [
                make_landed_file("x", "n,t,n\n1,2024-01-01,a\n2.5,,b"),
                make_landed_file("x", "N,t\n7,"),
                make_landed_file("x", "n\n1e3"),
            ]
        },
        [
            ("x", "n", "double", 1, 2, LANDED_AT),
            ("x", "n", "bigint", 1, 1, LANDED_AT),
            ("x", "n", "string", 1, 1, LANDED_AT),
            ("x", "t", "timestamp", 1, 1, LANDED_AT),
            ("x", "t", "empty", 1, 0, LANDED_AT),
        ],
    ),
    Example(
        "bronze_evolving_ingest",
        {
            "landed_files": [
                make_landed_file(
                    "payments",
                    'payment_value,Tip.Amount,note\n1.50,2,\n"1,50",3,\n1.505,,',
                ),
                make_landed_file(
                    "payments", "tip.amount,payment_value,till\n0.25,-4,7"
                ),
            ]
        },
        [
            ("payments", "payment_value", True, "decimal(18,2)", 4, 2, 2, -2.5),
            ("payments", "tip.amount", False, "double", 4, 3, 0, 5.25),
            ("payments", "till", False, "bigint", 4, 1, 0, 7),
            ("payments", "note", False, "string", 4, 0, 0, None),
        ],
        "NOT declared OR filled_values > 0",
    ),
    Example(
        "source_set_check",
        {"landed_files": DELIVERIES},
        [
            (1, 9, 0, 1, "", True, LANDED_AT),
            (2, 7, 1, 0, "payments,sellers", False, LANDED_AT),
        ],
        "drop_id < 3",
    ),
    Example(
        "landed_drops_publish",
        {"landed_files": DELIVERIES},
        [
            (1, "published", "", 1, 1, 10.5, 12),
            (2, "incomplete", "payments,sellers", None, 0, 0, 0),
            (3, "quarantined", "products,reviews", None, 0, 0, 0),
            (
                4,
                "failed",
                "duplicate_order_rate,fact_matches_orders,negative_amount_rate",
                1,
                0,
                0,
                0,
            ),
        ],
    ),
    Example(
        "reviews_upsert",
        {
            "reviews": [
                {
                    "review_id": "r",
                    "review_creation_date": "2024-05-01",
                    "review_answer_timestamp": "2025-01-01",
                },
                {
                    "review_id": "r",
                    "review_score": 5,
                    "review_answer_timestamp": "2024-12-31",
                },
                {"review_id": "tie", "order_id": "a", "review_score": 5},
                {"review_id": "tie", "order_id": "b", "review_score": 1},
            ]
        },
        [
            ("r", None, None, None, LANDED_AT, minute(0)),
            ("tie", "b", 1, None, None, None),
        ],
    ),
    Example(
        "pending_partitions",
        CHANGE_FEED_TABLES,
        [
            ("2023-01", "vanished", 0),
            ("2024-01", "processed", 1),
            ("2024-02", "processed", 1),
            ("2024-03", "pending", 1),
        ],
    ),
    Example(
        "stale_partitions",
        CHANGE_FEED_TABLES,
        [
            ("2023-01", 1, 0, 1, 0, True),
            ("2024-01", 2, 1, 1, 0, True),
            ("2024-02", 1, 1, 0, 0, False),
            ("2024-03", 0, 1, 0, 1, True),
        ],
    ),
    Example(
        "order_status_history",
        {
            "order_changes": [
                *(
                    make_order_change(number, order("a", order_status="shipped"))
                    for number in (2, 1, 1)
                ),
                make_order_change(3, order("a")),
                make_order_change(4, {"order_id": "a"}, "delete"),
                make_order_change(5, order("a"), "insert"),
                make_order_change(6, {"order_id": "b"}, "delete"),
            ]
        },
        [
            ("a", 1, "shipped", minute(1), minute(3), False, 2),
            ("a", 2, "delivered", minute(3), minute(4), False, 1),
            ("a", 3, "delivered", minute(5), None, True, 1),
        ],
    ),
    Example(
        "late_arrival_profile",
        # After the change of minute 100 come three that lag by 1, 60 and 61 minutes.
        {
            "order_changes": [
                make_order_change(100, order("a")),
                *(
                    make_order_change(number, order("a"), arrived_at="2025-01-02")
                    for number in (99, 40, 39, 39)
                ),
            ]
        },
        [
            ("order_changes", 60, 4, 2, 0.5),
            ("order_changes", 3_600, 4, 1, 0.25),
            ("order_changes", 86_400, 4, 0, 0),
            ("order_changes", 604_800, 4, 0, 0),
        ],
    ),
]
