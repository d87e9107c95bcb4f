"""Schemas and data contracts for the marketplace tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MONEY_TYPE = "decimal(18,2)"

# Valid values for `order_status`.
ORDER_STATUSES = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Constraints are checked by data quality jobs, never on load.

    `parents` maps each foreign key column to the table it references on a column of the same name.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def columns_of_type(self, data_type: str) -> list[str]:
        return [
            name
            for name, declared_type in self.columns.items()
            if declared_type == data_type
        ]


ORDERS = TableSpec(
    "shop_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    key=("order_id",),
    required=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    parents={"customer_id": "customers"},
)

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
    },
    key=("order_id", "order_item_id"),
    required=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    ),
    parents={
        "order_id": "shop_orders",
        "product_id": "products",
        "seller_id": "sellers",
    },
)

PAYMENTS = TableSpec(
    "payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY_TYPE,
    },
    key=("order_id", "payment_sequential"),
    required=("order_id", "payment_sequential", "payment_type", "payment_value"),
    parents={"order_id": "shop_orders"},
)

CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    key=("customer_id",),
    required=("customer_id", "customer_unique_id", "customer_city", "customer_state"),
)

PRODUCTS = TableSpec(
    "products",
    {"product_id": "string", "product_category_name": "string"},
    key=("product_id",),
    required=("product_id", "product_category_name"),
    parents={"product_category_name": "category_translation"},
)

REVIEWS = TableSpec(
    "reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    key=("review_id",),
    required=("review_id", "order_id", "review_score"),
    parents={"order_id": "shop_orders"},
)

SELLERS = TableSpec(
    "sellers",
    {"seller_id": "string", "seller_city": "string", "seller_state": "string"},
    key=("seller_id",),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
)

ORDER_CHANGES = TableSpec(
    "order_changes",
    {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp",
        "arrived_at": "timestamp",
        **ORDERS.columns,
    },
    key=("change_id",),
)

EXPOSURES = TableSpec(
    "exposures",
    {
        "log_id": "bigint",
        "experiment_name": "string",
        "exposure_id": "string",
        "customer_unique_id": "string",
        "customer_state": "string",
        "variant": "string",
        "exposed_at": "timestamp",
        "logged_at": "timestamp",
        "converted": "int",
        "payment_value": "string",
        "freight_value": "string",
        "delivery_days": "string",
    },
    key=("log_id",),
)

LANDED_FILES = TableSpec(
    "landed_files",
    {
        "file_id": "bigint",
        "drop_id": "bigint",
        "source_name": "string",
        "landed_at": "timestamp",
        "csv_text": "string",
    },
    key=("file_id",),
)

ORDER_FACT = TableSpec(
    "fact_orders",
    {
        "order_id": "string",
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
        "purchase_year": "int",
        "purchase_month": "int",
        "item_revenue": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
        "payment_value": MONEY_TYPE,
        "item_count": "bigint",
        "distinct_products": "bigint",
        "seller_count": "bigint",
        "max_installments": "int",
        "payment_types": "string",
        "review_score": "double",
        "delivered_on_time": "int",
        "delivery_days": "int",
    },
    key=("order_id",),
)

# The eight source tables that make up a complete data delivery.
SOURCES = {
    spec.name: spec
    for spec in (
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        CUSTOMERS,
        PRODUCTS,
        REVIEWS,
        SELLERS,
        CATEGORY_TRANSLATION,
    )
}

SOURCES_WITH_CONTRACTS = tuple(name for name, spec in SOURCES.items() if spec.required)
