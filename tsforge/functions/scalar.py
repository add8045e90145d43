"""Scalar column expressions. All of them are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_key(text: str | Column) -> Column:
    """The hour of a ``YYYY-MM-DD HH:MM[:SS[.f]]`` text: its first 13 characters."""
    return F.substring(_col(text), 1, 13)


def hour_key_to_ts(key: str | Column) -> Column:
    """Parse an hour key into a zone-less timestamp; NULL when it is no real hour."""
    valid = F.when(_col(key).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}$"), _col(key))
    parts = [F.substring(valid, at, size).cast("int") for at, size in ((1, 4), (6, 2), (9, 2), (12, 2))]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def first_match(text: str | Column, pattern: str) -> Column:
    """The first, unanchored match of ``pattern`` in ``text``; NULL when none."""
    return F.regexp_substr(_col(text), F.lit(pattern))


def log2_offset(x: str | Column, offset: float = 0.0) -> Column:
    """Base-2 logarithm of ``x + offset``; NULL where that is not positive."""
    shifted = _col(x) + F.lit(offset)
    return F.when(shifted > 0, F.log2(shifted))


def round_even(x: str | Column, digits: int = 2) -> Column:
    """Round half to even, as NumPy and pandas do."""
    return F.rint(_col(x) * F.lit(10.0 ** digits)) / F.lit(10.0 ** digits)


def argmax(scores: str | Column) -> Column:
    """0-based index of the largest entry; the lowest index wins ties."""
    z = _col(scores)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


