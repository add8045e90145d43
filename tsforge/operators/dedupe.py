"""Exact-duplicate handling.

Grouping on every column is the one shuffle these need. Spark groups NULL with
NULL and NaN with NaN, which is the "exact copy" notion of the feed. Partial
(map-side) aggregation collapses copies before the shuffle, so a group of copies
holding a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsforge.sources.tables import nan_to_null


def exact_dedupe(df: DataFrame) -> DataFrame:
    """Keep one copy of each group of rows equal in every column."""
    return df.dropDuplicates()


def dedupe_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per group of exact copies, with the group's size."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def repeated_rows(df: DataFrame, keys: list[str], compare: list[str], order: str,
                  occurrence_col: str = "occurrence") -> DataFrame:
    """Second and later rows of each group equal on ``keys + compare``.

    NaN is compared as NULL. ``occurrence`` is the 1-based rank of the row in its
    group, ordered by ``order``; first occurrences are not returned.
    """
    clean = df.withColumns({c: nan_to_null(c) for c in compare
                            if dict(df.dtypes)[c] in ("double", "float")})
    w = Window.partitionBy(*keys, *compare).orderBy(order)
    ranked = clean.withColumn(occurrence_col, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(occurrence_col) > 1)
