"""Builders for small test tables. All values are synthetic, including the corrupted ones."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import (
    EXPOSURES,
    LANDED_FILES,
    MONEY_TYPE,
    ORDER_CHANGES,
    SOURCES,
    TableSpec,
)

SPECS = {
    **SOURCES,
    **{spec.name: spec for spec in (ORDER_CHANGES, EXPOSURES, LANDED_FILES)},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 2),
}


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's schema. Omitted columns are null; timestamps may be ISO strings."""

    def cast_value(value, data_type: str):
        if data_type == "timestamp" and isinstance(value, str):
            return utc_timestamp(value)
        return (
            Decimal(str(value))
            if data_type == MONEY_TYPE and value is not None
            else value
        )

    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in spec.columns.items()}
    )
    typed_rows = [
        {name: cast_value(row[name], spec.columns[name]) for name in row}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def make_source_dataframes(
    spark: SparkSession, **rows: Iterable[Mapping]
) -> dict[str, DataFrame]:
    """Build DataFrames for all eight sources. Omitted sources are empty."""
    return {
        name: make_dataframe(spark, spec, rows.get(name, []))
        for name, spec in SOURCES.items()
    }


def write_tables(output_dir: Path, rows: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all eleven tables as Parquet and return the directory path. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, spec in SPECS.items():
        pq.write_table(
            make_arrow_table(spec, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_exports(output_dir: Path, rows: Mapping[str, Iterable[Mapping]]) -> str:
    """Write a CSV file for each given source and return the directory path."""
    output_dir.mkdir(parents=True)
    for name, records in rows.items():
        with open(
            output_dir / f"{name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, SOURCES[name].columns)
            writer.writeheader()
            writer.writerows(records)
    return str(output_dir)


def order(
    order_id: str, purchased_at: str | None = "2024-01-10 09:00", **columns
) -> dict:
    """Build a delivered order with its own customer ID."""
    return {
        "order_id": order_id,
        "customer_id": f"c-{order_id}",
        "order_status": "delivered",
        "order_purchase_timestamp": purchased_at,
        **columns,
    }


def make_order_change(
    change_id: int, row: Mapping, change_type: str = "update", **columns
) -> dict:
    """Build an order CDC event whose commit and arrival times are `change_id` minutes into 2025."""
    timestamp = utc_timestamp("2025-01-01") + timedelta(minutes=change_id)
    metadata = {"change_id": change_id, "change_type": change_type}
    return {
        **metadata,
        "changed_at": timestamp,
        "arrived_at": timestamp,
        **row,
        **columns,
    }


def make_valid_sources(orders: list[dict]) -> dict[str, list[dict]]:
    """Build sources that pass validation. Each order has a customer, one item (price 10, freight 2) and a payment."""
    order_ids = list(dict.fromkeys(row["order_id"] for row in orders))
    location = {"customer_city": "alba", "customer_state": "QB"}
    item = {
        "order_item_id": 1,
        "product_id": "p",
        "seller_id": "s",
        "price": 10,
        "freight_value": 2,
    }
    payment = {"payment_sequential": 1, "payment_type": "wallet", "payment_value": 12}
    return {
        "shop_orders": orders,
        "customers": [
            {"customer_id": f"c-{n}", "customer_unique_id": f"u-{n}", **location}
            for n in order_ids
        ],
        "order_items": [{"order_id": n, **item} for n in order_ids],
        "payments": [{"order_id": n, **payment} for n in order_ids],
        "reviews": [
            {"review_id": f"r-{n}", "order_id": n, "review_score": 4} for n in order_ids
        ],
        "products": [{"product_id": "p", "product_category_name": "lampe"}],
        "sellers": [{"seller_id": "s", "seller_city": "alba", "seller_state": "QB"}],
        "category_translation": [
            {"product_category_name": "lampe", "product_category_name_english": "lamps"}
        ],
    }


# Strings that differ only in case, padding or Unicode normalization form, or sort differently in UTF-16.
_EDGE_CASE_TEXTS = [
    "QB",
    "qb",
    " QB",
    "",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    'a,"b"\\\n',
]
_STATUSES = ["delivered"] * 12 + [
    "shipped",
    "created",
    "canceled",
    "Delivered",
    " delivered",
    "",
]
_NUMBER_TEXTS = [
    "7",
    " 7 ",
    "\t7",
    "7\n",
    "-0",
    "-3",
    "90",
    "300",
    "1000",
    "2500.5",
    "9" * 400,
]
_NUMBER_TEXTS += ["", "NaN", "1e3", "12,50", "5.", ".5", "+5", "\u0663"]
_TIME_TEXTS = [
    "2024-02-29",
    "2023-02-29",
    "2024-03-01T10:00:00",
    "2024-03-01 24:00:00",
    "2024",
]
_TIME_TEXTS += [
    "2024-03-01 10:00:60",
    "2024-03-01 10:00:00Z",
    " 2024-03-01",
    "1500-01-01",
    "soon",
]


def make_dirty_tables(seed: int = 0, orders: int = 150) -> dict[str, list[dict]]:
    """Generate all tables with nulls, duplicates, conflicting keys, orphan records and skewed values."""
    rng = random.Random(seed)

    def random_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 0.2 else rng.randrange(cardinality)}"

    def random_timestamp(days: int = 800) -> datetime:
        second_of_day = rng.choice([0, 0, 86_399.999999, rng.uniform(0, 86_400)])
        return utc_timestamp("2025-01-10") - timedelta(
            days=rng.randrange(days), seconds=-second_of_day
        )

    def random_value(name: str, data_type: str):
        if name in ("order_id", "customer_id", "review_id", "exposure_id"):
            return random_id(name[0], orders)
        if name.endswith("_id") and data_type == "string":
            return rng.choice([random_id(name[0], orders // 5)] * 20 + [""])
        if name == "order_status":
            return rng.choice(_STATUSES)
        if data_type == "timestamp":
            return random_timestamp()
        if data_type == MONEY_TYPE:
            return (
                Decimal(rng.choice([0, 5, 1005, rng.randrange(-3_000, 150_000)])) / 100
            )
        return rng.randrange(6) if data_type == "int" else rng.choice(_EDGE_CASE_TEXTS)

    def random_row(spec: TableSpec, **overrides) -> dict:
        first_column = next(iter(spec.columns))
        non_null_columns = [
            name for name in spec.columns if name == first_column or rng.random() > 0.1
        ]
        return {
            **{
                name: random_value(name, spec.columns[name])
                for name in non_null_columns
            },
            **overrides,
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)
        )
        return rng.sample(rows, len(rows))

    def random_feed_timestamps(event_column: str, arrival_column: str) -> dict:
        event_time = random_timestamp(days=70)
        delay = rng.choice([0, 0, 0, 60, 3_601, 86_400, 86_400.000001, 900_000])
        return {
            event_column: event_time,
            arrival_column: event_time + timedelta(seconds=delay),
        }

    def random_change(index: int) -> dict:
        change_type = rng.choice(
            ["insert", "update", "update", "update", "delete", "DELETE"]
        )
        metadata = {
            "change_id": 7 * index,
            "change_type": change_type,
            "order_id": random_id("o", orders),
        }
        in_transit = {"order_status": "shipped", "order_delivered_customer_date": None}
        overrides = (
            metadata
            | random_feed_timestamps("changed_at", "arrived_at")
            | rng.choice([{}, {}, in_transit])
        )
        return random_row(ORDER_CHANGES, **overrides)

    def random_exposure(index: int) -> dict:
        name = rng.choice(["big"] * 6 + ["", "one arm", "flat", "no sales"])
        variants = ["control", "treatment"] * 6 + ["Control", None]
        measures = {
            measure: (
                "0.1"
                if name == "flat"
                else rng.choice([*_NUMBER_TEXTS, None, str(index)])
            )
            for measure in ("payment_value", "freight_value", "delivery_days")
        }
        return random_row(
            EXPOSURES,
            log_id=3 * index,
            experiment_name=name,
            variant="control" if name == "one arm" else rng.choice(variants),
            converted=0 if name == "no sales" else rng.choice([0, 0, 1, 1, 2, None]),
            **measures,
            **random_feed_timestamps("exposed_at", "logged_at"),
        )

    def random_landed_file(file_id: int) -> dict:
        source = rng.choice([*list(SOURCES)[:-1], "shop_orders", "reviews"])
        columns = SOURCES[source].columns
        header = rng.sample(list(columns), len(columns) - rng.choice([0, 0, 1]))
        header += rng.choice([[], [], [header[0]], ["note"], ["", ""]])
        values_by_type = {
            "string": _EDGE_CASE_TEXTS + ["x\r\n\r\ny", '"'],
            "timestamp": _TIME_TEXTS,
        }
        buffer = io.StringIO()
        buffer.write(rng.choice(["", "\ufeff", "\ufeff\r\n\n"]))
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerow(rng.choice([name, f" {name.upper()} "]) for name in header)
        for _ in range(rng.randrange(5)):
            fields = [
                rng.choice(values_by_type.get(columns.get(name), _NUMBER_TEXTS))
                for name in header
            ]
            writer.writerow(
                rng.choice([fields, fields, fields[:-1], [*fields, "x"], [], [""]])
            )
        return {
            "file_id": file_id,
            "drop_id": rng.randrange(6),
            "source_name": rng.choice([source] * 9 + [source.upper()]),
            "landed_at": random_timestamp(days=60) + timedelta(days=30),
            "csv_text": rng.choice(
                [buffer.getvalue()] * 8 + [buffer.getvalue()[:-2], ""]
            ),
        }

    row_counts = {
        "order_items": 2 * orders,
        "products": orders // 5,
        "sellers": orders // 5,
    }
    tables = {
        name: add_duplicates(
            [random_row(spec) for _ in range(row_counts.get(name, orders))]
        )
        for name, spec in SOURCES.items()
    }
    return {
        **tables,
        "category_translation": [
            {"product_category_name": local, "product_category_name_english": english}
            for local, english in {
                "QB": "lamps",
                "qb": "lamps",
                "\u00e9": "unknown",
            }.items()
        ],
        "order_changes": add_duplicates([random_change(n) for n in range(orders)]),
        "exposures": add_duplicates([random_exposure(n) for n in range(3 * orders)]),
        "landed_files": [random_landed_file(n) for n in range(orders // 2)],
    }
