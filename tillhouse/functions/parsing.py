"""Strict parsers for strings from external sources. Malformed values become null.

Spark's casts also accept `NaN`, `1e5` or a bare year, which would make invalid input look valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-5][0-9])?"
)
_AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"

# Database exports also contain ten-digit integers and timestamps with minute precision,
# fractional seconds or a UTC offset.
_EXPORT_PATTERNS = {
    "int": r"-?[0-9]{1,10}",
    "timestamp": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d(:\d\d)?)?)?)?",
}


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_integer(text: Column, max_digits: int) -> Column:
    return _is_full_match(text, f"-?[0-9]{{1,{max_digits}}}")


def is_number(text: Column) -> Column:
    """Check whether the string consists of digits with an optional minus sign and fractional part."""
    return _is_full_match(text, _NUMBER_PATTERN)


def parse_number(text: Column, data_type: str = "double") -> Column:
    return F.when(is_number(text), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD` date, optionally followed by a space or `T` and a valid `hh:mm:ss`."""
    return F.when(_is_full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as a type declared in a source schema or returned by `inferred_type`."""
    if data_type == "string":
        return text
    if data_type == "timestamp":
        return parse_timestamp(text)
    if data_type in ("int", "bigint"):
        return F.when(
            is_integer(text, max_digits=9 if data_type == "int" else 18),
            text.try_cast(data_type),
        )
    return F.when(
        _is_full_match(
            text, _NUMBER_PATTERN if data_type == "double" else _AMOUNT_PATTERN
        ),
        text.try_cast(data_type),
    )


def parse_exported(text: Column, data_type: str) -> Column:
    """Parse like `parse_as`, but also accept the marketplace's export formats to avoid data loss."""
    if data_type in _EXPORT_PATTERNS:
        return F.when(
            _is_full_match(text, _EXPORT_PATTERNS[data_type]), text.try_cast(data_type)
        )
    return parse_as(text, data_type)


def inferred_type(text: Column) -> Column:
    """Infer the narrowest type that fits all non-null strings in a group; `empty` if there are none."""
    return (
        F.when(F.count(text) == 0, "empty")
        .when(F.bool_and(is_integer(text, max_digits=18)), "bigint")
        .when(F.bool_and(is_number(text)), "double")
        .when(F.count(parse_timestamp(text)) == F.count(text), "timestamp")
        .otherwise("string")
    )
