"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id item row count rank size length score group root piece copies pattern draw secrets part kept".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    data = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(data).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA, partitions))


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_prose(seed: int, count: int) -> str:
    """Generate `count` random words in sentences averaging about eight words."""
    rng = random.Random(seed)
    return (
        " ".join(
            word + "." * (rng.random() < 0.125) for word in random_words(seed, count)
        ).rstrip(".")
        + "."
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


LONG_TEXT = random_prose(99, 200_000)

# Covers nulls in every column, blank texts, a very long text, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None, "en", "a"),
    (9002, "", None, None),
    (9003, " \t\n", "en", "b"),
    (9004, LONG_TEXT, None, "a"),
    (9005, random_prose(95, 60), "en", None),
    (9005, random_prose(95, 60), "en", None),
    (9006, "b " + random_prose(96, 60), "en", "b"),
    (9006, "a " + random_prose(97, 60), "en", "b"),
    (None, random_prose(98, 60), "en", "b"),
]
# The edge-case rows that remain after an operator deduplicates by id.
EDGE_CASE_DOCUMENTS = [EDGE_CASE_ROWS[index] for index in (0, 1, 2, 3, 4, 7)]
