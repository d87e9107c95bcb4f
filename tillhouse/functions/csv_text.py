"""Parse CSV documents (RFC 4180) stored in a string column.

`from_csv` parses one record with a fixed schema, but each landed file has many records and its own
header. Possessive quantifiers avoid backtracking and stack overflows on long quoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = r"\A\uFEFF"
_QUOTED_PART = r'(?:"(?:[^"]++|"")*+")?+'
_BARE_CR = r"\r(?!\n)"
_FIELD = rf"{_QUOTED_PART}(?:[^,\r\n]++|{_BARE_CR})*+"
_RECORD = rf"(?=[^\r\n]|{_BARE_CR}){_FIELD}(?:,{_FIELD})*+"
_LINE = rf"(?:[^\r\n]++|{_BARE_CR})++"


def first_line(document: Column) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return F.regexp_extract(document, rf"{_BYTE_ORDER_MARK}?+(?:\r?\n)*+({_LINE})", 1)


def split_records(document: Column) -> Column:
    """Split a document into records, header first. Skip empty lines and keep quoted line breaks."""
    return F.regexp_extract_all(
        F.regexp_replace(document, _BYTE_ORDER_MARK, ""), F.lit(_RECORD), 0
    )


def strip_quotes(field: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values. Empty fields become empty strings."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(strip_quotes(field), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED_PART}[^,]*+),")
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def header_name(field: Column) -> Column:
    return F.lower(F.trim(field))
