"""Worked examples: small synthetic tables with hand-calculated expected rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Example(NamedTuple):
    """A query, its input tables, and all rows expected after applying the `where` filter to its result."""

    query: str
    tables: Mapping[str, Sequence[Mapping]]
    expected: Sequence[tuple]
    where: str = "true"
