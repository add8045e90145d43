"""Profiling: per-column quality figures, summary statistics, exact and
approximate quantiles, box-plot figures, histograms and label shares.

Statistics are computed on a long table ``(keys..., measure, value)`` so one
aggregation covers every measure. Exact quantiles start from a sketch that
brackets each wanted position between two values. Values outside the brackets
are only counted where they lie; those inside are counted per ``(group, value)``,
range-partitioned over many tasks and ranked, a value's rank being its task's
offset plus a running count inside the task. So few values are shuffled, and a
group holding most of the rows is spread over every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsforge.functions.scalar import round_even
from tsforge.session import materialize, store_table
from tsforge.sources.tables import nan_to_null

QUARTILES = (0.25, 0.5, 0.75)
#: Accuracy of the sketch that brackets quantiles; its ranks are off by a group's size over this number.
SKETCH_ACCURACY = 1000


def long_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                  measure_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Unpivot ``measures`` into ``(ids..., measure, value)``; NaN becomes NULL."""
    long = df.select(*ids, *[nan_to_null(m).alias(m) for m in measures])
    return long.unpivot(list(ids), list(measures), measure_col, value_col)


def _brackets(values: DataFrame, group: Sequence[str], probs: Sequence[float], value_col: str) -> DataFrame:
    """Per group its size ``_n`` and for every quantile a bracket ``lo, hi`` that holds the values it is made of.

    ``outside`` is the number of smaller values that are in no bracket. If a
    bracket of the sketch turns out to miss its position, as happens in very small
    groups, the group's brackets are widened to all of its values.
    """
    v, margin = F.col(value_col), 3 / SKETCH_ACCURACY
    ends = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    near = store_table(values.groupBy(*group).agg(F.percentile_approx(v, ends, SKETCH_ACCURACY).alias("_near")))
    bounds = [(F.col("_near")[2 * i], F.col("_near")[2 * i + 1]) for i in range(len(probs))]
    inside = reduce(or_, [v.between(lo, hi) for lo, hi in bounds])
    counted = values.join(near, list(group)).groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"), F.first("_near").alias("_near"),
        *[count.alias(f"_{name}{i}") for i, (lo, hi) in enumerate(bounds) for name, count in (
            ("below", F.count_if(v < lo)), ("upto", F.count_if(v <= hi)), ("outside", F.count_if((v < lo) & ~inside)))])
    at = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    held = reduce(and_, [(F.col(f"_below{i}") <= F.floor(k)) & (F.col(f"_upto{i}") > F.ceil(k)) for i, k in enumerate(at)])
    return store_table(counted.select(*group, "_n", F.array(*[
        F.struct(F.when(held, lo).otherwise(F.col("_min")).alias("lo"), F.when(held, hi).otherwise(F.col("_max")).alias("hi"),
                 F.when(held, F.col(f"_outside{i}")).otherwise(0).alias("outside"))
        for i, (lo, hi) in enumerate(bounds)]).alias("_brackets")))


def ranked_near(long: DataFrame, group: Sequence[str], probs: Sequence[float], value_col: str = "value") -> DataFrame:
    """``(group..., value, c, before, n)`` for the values around every quantile.

    A value occurs ``c`` times in its group of ``n`` values, ``before`` of which are smaller.
    """
    values = long.select(*group, value_col).where(F.col(value_col).isNotNull())
    brackets = [F.col("_brackets")[i] for i in range(len(probs))]
    outside = F.coalesce(*[F.when(F.col(value_col).between(b["lo"], b["hi"]), b["outside"]) for b in brackets])
    counts = (values.join(_brackets(values, group, probs, value_col), list(group))
              .withColumn("_outside", outside).where("_outside is not null")
              .groupBy(*group, value_col, "_outside", "_n").agg(F.count(F.lit(1)).alias("c")))
    ranked = _ranked(counts, group, value_col)
    return ranked.select(*group, value_col, "c", (F.col("before") + F.col("_outside")).alias("before"), F.col("_n").alias("n"))


def _ranked(counts: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Add ``before``: how many of the group's counted values are smaller.

    The count table is range-partitioned on ``(group..., value)``, so even a
    group holding most of the rows is cut over many tasks. Each task sums its
    counts per group; a running sum over those small per-(task, group) totals
    gives every task's offset, and a running sum inside the task finishes the
    rank.
    """
    g = list(group)
    parts = max(1, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # stored, since every sampling cuts the ranges anew and both branches below must see the same ones
    spread = materialize(counts.repartitionByRange(parts, *g, value_col).withColumn("_pid", F.spark_partition_id()))
    totals = spread.groupBy("_pid", *g).agg(F.sum("c").alias("_s"))
    earlier = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *g, F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid", *g).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = spread.withColumn("_in", F.coalesce(F.sum("c").over(inside), F.lit(0)))
    return (ranked.join(offsets, ["_pid", *g])
            .withColumn("before", F.col("_off") + F.col("_in"))
            .drop("_pid", "_off", "_in"))


def _order_stat(k: Column, value_col: str) -> Column:
    # the value at 0-based sorted index k is the largest value with fewer than k+1 values before it
    return F.max(F.when(F.col("before") <= k, F.col(value_col)))


def quantile_aggs(probs: Sequence[float], names: Sequence[str], value_col: str = "value") -> list[Column]:
    """Aggregates over a ranked count table giving linearly interpolated quantiles."""
    out = []
    for p, name in zip(probs, names):
        idx = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(idx), F.ceil(idx)
        x_lo, x_hi = _order_stat(lo, value_col), _order_stat(hi, value_col)
        frac = F.first(idx - lo)
        out.append((x_lo + frac * (x_hi - x_lo)).alias(name))
    return out


def exact_quantiles(long: DataFrame, group: Sequence[str], probs: Sequence[float] = QUARTILES,
                    names: Sequence[str] = ("q25", "q50", "q75"), value_col: str = "value") -> DataFrame:
    """Exact quantiles with linear interpolation at 0-based position p·(n−1).

    Returns ``group..., n, <names>`` for groups with at least one value.
    """
    ranked = ranked_near(long, group, probs, value_col)
    return ranked.groupBy(*group).agg(F.first("n").cast("bigint").alias("n"),
                                      *quantile_aggs(probs, names, value_col))


def approx_quantiles(long: DataFrame, group: Sequence[str], probs: Sequence[float] = QUARTILES,
                     names: Sequence[str] = ("q25", "q50", "q75"), value_col: str = "value",
                     accuracy: int = 10000) -> DataFrame:
    """Mergeable-sketch quantiles (rank error about n/accuracy); every result is a
    value of the group. Memory per group is bounded by ``accuracy``."""
    arr = F.percentile_approx(F.col(value_col), list(probs), accuracy)
    agg = long.groupBy(*group).agg(F.count(value_col).alias("n"), arr.alias("_q"))
    return agg.select(*group, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def all_groups(long: DataFrame, group: Sequence[str]) -> DataFrame:
    return long.select(*group).distinct()


def summary_stats(long: DataFrame, group: Sequence[str], digits: int | None = 2,
                  value_col: str = "value") -> DataFrame:
    """Per group: n, mean, sample std, min, exact quartiles, max.

    Groups without values get n = 0 and NULL statistics.
    """
    basic = long.groupBy(*group).agg(
        F.count(value_col).alias("n"),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    quart = exact_quantiles(long, group, value_col=value_col).drop("n")
    out = basic.join(quart, list(group), "left")
    stats = ["mean", "std", "min", "q25", "q50", "q75", "max"]
    if digits is not None:
        out = out.withColumns({s: round_even(s, digits) for s in stats})
    return out.select(*group, "n", *stats)


def box_stats(long: DataFrame, group: Sequence[str], k: float = 1.5,
              value_col: str = "value") -> DataFrame:
    """Quartiles, fences, whiskers and outlier count per group.

    Whiskers are the furthest values within the fences, never inside the box.
    A value is an outlier exactly when it lies outside the fences.
    """
    quart = exact_quantiles(long, group, names=("q1", "median", "q3"), value_col=value_col)
    quart = store_table(quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "lower_fence": F.col("q1") - k * F.col("iqr"),
        "upper_fence": F.col("q3") + k * F.col("iqr"),
    }))
    v, lf, uf = F.col(value_col), F.col("lower_fence"), F.col("upper_fence")
    tails = long.join(quart.select(*group, "lower_fence", "upper_fence"), list(group)).groupBy(*group).agg(
        F.min(F.when(v >= lf, v)).alias("_lw"),
        F.max(F.when(v <= uf, v)).alias("_uw"),
        F.count_if((v < lf) | (v > uf)).alias("n_outliers"),
    )
    out = all_groups(long, group).join(quart, list(group), "left").join(tails, list(group), "left")
    return out.select(
        *group,
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
        "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
        F.least("_lw", "q1").alias("lower_whisker"),
        F.greatest("_uw", "q3").alias("upper_whisker"),
        F.when(F.col("n").isNotNull(), F.col("n_outliers")).alias("n_outliers"),
    )


def iqr_fences(df: DataFrame, keys: Sequence[str], columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row per key with the fences ``q1 − k·iqr`` and ``q3 + k·iqr`` of every column.

    The table is stored, so that Spark knows its size and can broadcast it
    instead of shuffling the rows it is joined to.
    """
    long = long_measures(df, keys, columns)
    quart = exact_quantiles(long, [*keys, "measure"], (0.25, 0.75), ("_q1", "_q3"))
    reach = k * (F.col("_q3") - F.col("_q1"))
    fences = quart.select(*keys, "measure", F.struct((F.col("_q1") - reach).alias("lo"), (F.col("_q3") + reach).alias("hi")).alias("f"))
    return store_table(fences.groupBy(*keys).agg(*[
        F.max(F.when(F.col("measure") == c, F.col("f"))).alias(f"_fence_{c}") for c in columns]))


def within_fences(column: str) -> Column:
    """Whether a value lies within its key's fences; NULL and NaN never do."""
    fence = F.col(f"_fence_{column}")
    return F.coalesce(nan_to_null(column).between(fence["lo"], fence["hi"]), F.lit(False))


def iqr_filter(df: DataFrame, keys: Sequence[str], column: str, k: float = 1.5) -> DataFrame:
    """Rows of ``df`` within the fences of ``column``, quartiles per key."""
    return df.join(iqr_fences(df, keys, [column], k), list(keys)).where(within_fences(column)).select(df.columns)


def histogram(long: DataFrame, group: Sequence[str], bins: int = 10, value_col: str = "value") -> DataFrame:
    """Equal-width bins over ``[min, max]`` per group; the last bin is closed.

    A constant group is widened to ``[v − 0.5, v + 0.5]``. Every bin is returned,
    with ``n = 0`` when empty.
    """
    rng = long.groupBy(*group).agg(F.min(value_col).alias("_mn"), F.max(value_col).alias("_mx"))
    rng = rng.where(F.col("_mn").isNotNull()).select(
        *group,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.least(F.floor((F.col(value_col) - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    counts = (long.where(F.col(value_col).isNotNull()).join(rng, list(group))
              .groupBy(*group, b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    all_bins = rng.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (all_bins.join(counts, [*group, "bin"], "left")
            .select(*group, "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n")))


def category_shares(df: DataFrame, keys: Sequence[str], column: str, labels: Sequence[str],
                    label_col: str = "label", digits: int = 2) -> DataFrame:
    """Count of each listed label per key (0 when absent) and its percentage of
    the listed labels only; other values and NULLs are left out."""
    counts = df.groupBy(*keys).agg(*[
        F.count_if(F.col(column) == F.lit(lab)).alias(f"_n{i}") for i, lab in enumerate(labels)])
    total = sum((F.col(f"_n{i}") for i in range(1, len(labels))), F.col("_n0"))
    stacked = counts.select(*keys, total.alias("_tot"), F.explode(F.array(*[
        F.struct(F.lit(lab).alias(label_col), F.col(f"_n{i}").alias("n")) for i, lab in enumerate(labels)
    ])).alias("_s")).select(*keys, "_tot", "_s.*")
    pct = F.when(F.col("_tot") > 0, round_even(F.col("n") * 100.0 / F.col("_tot"), digits)).otherwise(F.lit(0.0))
    return stacked.withColumn("pct", pct).drop("_tot")


def quality_report(df: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """Per column: type, row and distinct-row counts, non-null and null counts,
    and the non-null values held by groups of two or more identical rows.

    One shuffle: the table is grouped on all columns once, and every figure is
    a weighted sum over those groups.
    """
    cols = df.columns
    types = dict(df.dtypes)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))

    def present(c: str) -> Column:
        if nan_as_null and types[c] in ("double", "float"):
            return nan_to_null(c).isNotNull()
        return F.col(c).isNotNull()

    aggs = [F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.sum(F.when(present(c), F.col("_c")).otherwise(0)).alias(f"_nn{i}"))
        aggs.append(F.sum(F.when(present(c) & (F.col("_c") > 1), F.col("_c")).otherwise(0)).alias(f"_dn{i}"))
    wide = groups.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"), F.col(f"_dn{i}").alias("dup_non_null"))
        for i, c in enumerate(cols)]))
    long = wide.select(F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                       F.col("distinct_rows").cast("bigint"), rows.alias("_r")).select(
        "_r.column_name", "_r.data_type", "n_rows", "distinct_rows",
        F.coalesce("_r.non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("_r.dup_non_null", F.lit(0)).cast("bigint").alias("dup_non_null"))
    return long.select("column_name", "data_type", "n_rows", "distinct_rows", "non_null",
                       (F.col("n_rows") - F.col("non_null")).alias("nulls"),
                       (F.col("n_rows") - F.col("non_null") > 0).alias("has_nulls"),
                       "dup_non_null")
