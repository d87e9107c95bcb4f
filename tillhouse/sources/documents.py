"""Read and write small JSON documents for users and dashboards: reports, results and run state."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import filesystem


def write_json_document(
    spark: SparkSession, path: str, document: Mapping[str, Any]
) -> None:
    filesystem.write_text(spark, path, json.dumps(document, indent=2) + "\n")


def read_json_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read each JSON file as one row. `path` may be a file, a directory or a glob over multiple runs."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
