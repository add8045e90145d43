"""Positional operators on keyed series: row positions, edge means, split
halves, missing periods and long-form measure tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsforge.sources.tables import nan_to_null


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column | None = None,
                  pos_col: str = "pos", n_col: str | None = "n") -> DataFrame:
    """Add the 0-based position of each row in its key's series, and its length.

    With ``block`` (a coarse, order-preserving function of the order columns,
    such as the year of a date), rows are numbered within each (key, block) and
    offset by the row counts of earlier blocks. The numbering then runs in as
    many tasks as there are blocks instead of one task per key, so a single very
    long series is not sorted in one task.
    """
    keys = list(keys)
    if block is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn(pos_col, (F.row_number().over(w) - 1).cast("bigint"))
        if n_col:
            out = out.withColumn(n_col, F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("bigint"))
        return out
    tagged = df.withColumn("_blk", block)
    counts = tagged.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk",
                            F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    inner = Window.partitionBy(*keys, "_blk").orderBy(*order)
    out = tagged.join(offsets, [*keys, "_blk"]).withColumn(
        pos_col, (F.col("_off") + F.row_number().over(inner) - 1).cast("bigint"))
    if n_col:
        out = out.withColumn(n_col, F.col("_n").cast("bigint"))
    return out.drop("_blk", "_off", "_n", "_c")


def edge_means(df: DataFrame, keys: Sequence[str], measures: Sequence[str], k: int,
               pos_col: str = "pos", n_col: str = "n") -> DataFrame:
    """``sum / k`` over the first and the last ``k`` rows of each series.

    A NULL or NaN adds 0 but still counts in the divisor, so this is not ``avg``.
    Returns ``keys..., measure, first_mean, last_mean``.
    """
    pos, n = F.col(pos_col), F.col(n_col)
    aggs = []
    for i, m in enumerate(measures):
        v = F.coalesce(nan_to_null(m), F.lit(0.0))
        aggs.append(F.sum(F.when(pos < k, v).otherwise(0.0)).alias(f"_f{i}"))
        aggs.append(F.sum(F.when(pos >= n - k, v).otherwise(0.0)).alias(f"_l{i}"))
    wide = df.groupBy(*keys).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), (F.col(f"_f{i}") / k).alias("first_mean"),
                 (F.col(f"_l{i}") / k).alias("last_mean")) for i, m in enumerate(measures)]))
    return wide.select(*keys, stacked.alias("_s")).select(*keys, "_s.*")


def split_half_stats(df: DataFrame, keys: Sequence[str], value: str, pos_col: str = "pos",
                     n_col: str = "n") -> DataFrame:
    """Mean and population variance of the two halves of each series.

    The cut is ``n / 2`` rounded half to even; the first half is positions
    ``0 .. cut − 1``.
    """
    cut = F.bround(F.col(n_col) / 2.0, 0).cast("bigint")
    first = F.col(pos_col) < cut
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        F.first(n_col).cast("bigint").alias("n"),
        F.first(cut).alias("cut"),
        F.avg(F.when(first, v)).alias("mean_1"),
        F.var_pop(F.when(first, v)).alias("var_1"),
        F.avg(F.when(~first, v)).alias("mean_2"),
        F.var_pop(F.when(~first, v)).alias("var_2"),
    )


def missing_months(df: DataFrame, keys: Sequence[str], month_col: str = "dt") -> DataFrame:
    """Months absent between each key's first and last month, with the start
    and length of the run of consecutive missing months each belongs to."""
    months = df.select(*keys, month_col).distinct()
    nxt = F.lead(month_col).over(Window.partitionBy(*keys).orderBy(month_col))
    gaps = months.withColumn("_next", nxt).withColumn(
        "_gap", F.months_between("_next", month_col).cast("bigint") - 1).where(F.col("_gap") > 0)
    run_start = F.add_months(month_col, 1)
    return gaps.select(
        *keys,
        F.explode(F.sequence(run_start, F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH"))).alias("dt"),
        run_start.alias("run_start"), F.col("_gap").alias("run_length"))


def series_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``(ids..., measure, value)`` for every non-null, non-NaN measure value."""
    long = df.select(*ids, *[nan_to_null(m).alias(m) for m in measures]).unpivot(
        list(ids), list(measures), "measure", "value")
    return long.where(F.col("value").isNotNull())
