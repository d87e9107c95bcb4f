"""Deterministic ID hashing, so a unit's experiment arm assignment never depends on other rows."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_HEX_DIGITS = 16
_MAX_HASH = 2**64 - 1


def _digest(unit_id: Column, seed: Column | int) -> Column:
    salted_id = F.concat(F.lit(seed).cast("string"), F.lit(":"), unit_id.cast("string"))
    return F.sha2(salted_id, 256)


def unit_hash(unit_id: Column, seed: Column | int) -> Column:
    """Map the first 64 bits of the SHA-256 of `seed:id` to [0, 1]. Return null for a null ID."""
    hex_prefix = F.substring(_digest(unit_id, seed), 1, _HASH_HEX_DIGITS)
    return F.conv(hex_prefix, 16, 10).cast("double") / float(_MAX_HASH)


def is_hash_below(unit_id: Column, seed: Column | int, threshold: float) -> Column:
    """Check whether `unit_hash` is below `threshold`, comparing hex strings without conversion."""
    return (
        _digest(unit_id, seed)
        < f"{math.ceil(Fraction(threshold) * _MAX_HASH):0{_HASH_HEX_DIGITS}x}"
    )
