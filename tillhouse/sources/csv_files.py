"""Read and write CSV exports. Each is a single file or a directory of files with the same header."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import DataError, MissingSourcesError
from tillhouse.operators.columns import (
    conform_to_schema,
    normalize_names,
    infer_undeclared_types,
)
from tillhouse.session import configure, run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.schemas import SOURCES

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unquoted empty fields are always read as null. Setting `nullValue` to a sentinel that never occurs
# in text (Unicode noncharacters) stops Spark from also reading quoted empty strings as null.
_NULL_SENTINEL = "\ufdd0\ufdef"


def _scan_quote_transitions(spark: SparkSession, path: str) -> DataFrame:
    """Compute how each non-empty line changes the quote state (inside or outside a quoted value).

    Escaped (doubled) quotes have no effect. An unescaped quote that is not at the start of a field
    either `closes` a value or is a literal; both reset the state to outside. Each later quote
    `toggles` the state.
    """
    # A task reads fewer lines than its split has bytes, so position increases monotonically within a file.
    position = F.col(
        "_metadata.file_block_start"
    ) + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        position.alias("position"),
        F.replace("value", F.lit('""')).alias("single"),
    )
    after_last_close = F.regexp_extract(
        F.reverse("single"), r'\A(?:[^"]++|"(?![^,]))*+', 0
    )
    has_quote = F.col("single").contains('"')
    return lines_df.filter(F.col("value") != "").select(
        "file",
        "position",
        (has_quote & F.col("single").rlike('[^,]"')).alias("closes"),
        (has_quote & (F.regexp_count(after_last_close, F.lit('"')) % 2 == 1)).alias(
            "toggles"
        ),
        F.rtrim("value", F.lit("\r")).contains("\r").alias("has_return"),
        F.col("value").endswith("\r").alias("ends_in_return"),
    )


def _require_closed_quotes(transitions_df: DataFrame) -> None:
    last_close_df = (
        transitions_df.filter("closes")
        .groupBy("file")
        .agg(F.max("position").alias("outside_at"))
    )
    toggles_df = transitions_df.filter("toggles").join(last_close_df, "file", "left")
    toggle_counts_df = (
        toggles_df.filter("outside_at IS NULL OR position >= outside_at")
        .groupBy("file")
        .count()
    )
    if (
        malformed_file := toggle_counts_df.filter("count % 2 = 1")
        .agg(F.min("file"))
        .first()[0]
    ):
        raise DataError(f"A quote in {malformed_file} is never closed")


def _detect_multiline_options(spark: SparkSession, path: str) -> dict:
    """Infer the `multiLine` and `lineSep` reader options from the file contents alone."""
    transitions_df = _scan_quote_transitions(spark, path)
    last_toggle, last_close = (
        F.max(F.when(F.col(name), F.col("position"))) for name in ("toggles", "closes")
    )
    file_flags_df = transitions_df.groupBy("file").agg(
        F.bool_or(F.col("toggles") | F.col("has_return")).alias("spans_lines"),
        (last_toggle >= F.coalesce(last_close, F.lit(0))).alias("in_doubt"),
        F.min_by("ends_in_return", "position").alias("crlf"),
    )
    is_multiline, may_have_unclosed_quote, uses_crlf = file_flags_df.agg(
        F.bool_or("spans_lines"), F.bool_or("in_doubt"), F.bool_and("crlf")
    ).first()
    if may_have_unclosed_quote:
        _require_closed_quotes(transitions_df)
    # Set CRLF explicitly: Spark's auto-detection would also normalize it to LF inside values.
    return (
        {"multiLine": True, "lineSep": "\r\n" if uses_crlf else None}
        if is_multiline
        else {}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV with an explicit schema, inferred types or (by default) strings. No record is dropped.

    An unclosed quote or a mismatched header fails the read with an error that names the file.
    Files are split across tasks unless there are multiline values. In that case each file is read
    by a single task, so such exports should be delivered as a directory of part files.
    """
    options = {
        "header": True,
        "mode": "PERMISSIVE",
        "nullValue": _NULL_SENTINEL,
        **_CSV_DIALECT_OPTIONS,
    }
    options |= _detect_multiline_options(configure(spark), path)
    schema = schema or spark.read.csv(path, inferSchema=infer_types, **options).schema
    # In multiline mode, an unescaped quote may mean that a later record was parsed as part of the value.
    unescaped_quote_handling = "RAISE_ERROR" if "multiLine" in options else None
    return spark.read.csv(
        path,
        schema,
        enforceSchema=False,
        unescapedQuoteHandling=unescaped_quote_handling,
        **options,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV directory in a format that round-trips losslessly through `read_csv`."""
    writer = df.write.options(
        **_CSV_DIALECT_OPTIONS, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, mode="overwrite", header=True)


@dataclass(frozen=True)
class CsvDelivery:
    """A directory of source exports, each named `<table>.csv` unless overridden in `file_names`.

    Undeclared columns are read as strings, preserving leading zeros, unless `infer_types` is set.
    """

    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = False

    @classmethod
    def of(cls, source: CsvDelivery | str) -> CsvDelivery:
        return source if isinstance(source, cls) else cls(source)

    def path(self, table: str) -> str:
        return filesystem.join(self.folder, self.file_names.get(table, f"{table}.csv"))

    def load(
        self, spark: SparkSession, tables: Collection[str]
    ) -> dict[str, DataFrame]:
        """Load the exports, normalize their column names and cast them with `conform_to_schema`.

        Raises `MissingSourcesError` listing every missing export.
        """
        missing_paths = [
            path
            for path in map(self.path, tables)
            if not filesystem.exists(spark, path)
        ]
        if missing_paths:
            raise MissingSourcesError(missing_paths)

        def load_table(table: str) -> DataFrame:
            df = normalize_names(read_csv(spark, self.path(table)))
            spec = SOURCES[table]
            return conform_to_schema(
                infer_undeclared_types(df, spec) if self.infer_types else df, spec
            )

        return dict(zip(tables, run_concurrently(spark, load_table, tables)))
