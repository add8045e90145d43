"""Deals the rows of a table into shards in a reproducible random order.

Rows are numbered by their ids, and a keyed Feistel network permutes the
numbers, so the shard and slot of a row number follow from the number, the row
count and the seed alone, and so does the row number of a shard's slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rounds of the network, each changing both halves of a number.
ROUNDS = 3
#: Rows numbered together, and the most groups of them.
GROUP_ROWS, MOST_GROUPS = 1000, 1 << 20


def _scrambled(value: Column, left: int, right: int, seed: int, back: bool) -> Column:
    """One pass of the network over the numbers below ``left * right``, or its inverse."""
    def key(i: Column, half: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), i, half), F.lit(size))

    def forth(halves: Column, i: Column) -> Column:
        a = F.pmod(halves["a"] + key(i, halves["b"], left), F.lit(left))
        return F.struct(a.alias("a"), F.pmod(halves["b"] + key(-i, a, right), F.lit(right)).alias("b"))

    def undone(halves: Column, i: Column) -> Column:
        b = F.pmod(halves["b"] - key(-i, halves["a"], right), F.lit(right))
        return F.struct(F.pmod(halves["a"] - key(i, b, left), F.lit(left)).alias("a"), b.alias("b"))

    rounds = range(ROUNDS, 0, -1) if back else range(1, ROUNDS + 1)
    halves = F.struct(F.pmod(value, F.lit(left)).alias("a"), F.call_function("div", value, F.lit(left)).alias("b"))
    return F.aggregate(F.array(*map(F.lit, rounds)), halves, undone if back else forth,
                       lambda h: h["a"] + h["b"] * F.lit(left))


def permuted(value: Column, n: int, seed: int, back: bool = False) -> Column:
    """Where a seeded permutation of 0 .. n - 1 puts ``value``; ``back`` gives its inverse.

    The network permutes the smallest near-square rectangle that holds n
    numbers. A number that lands outside 0 .. n - 1 goes through it again until
    it lands inside, at the latest after as many steps as there are numbers outside.
    """
    left = isqrt(max(n, 1) - 1) + 1
    right = -(-max(n, 1) // left)

    def again(v: Column, _=None) -> Column:
        return F.when(v < n, v).otherwise(_scrambled(v, left, right, seed, back))

    landed = F.array(_scrambled(value.cast("long"), left, right, seed, back))
    outside = F.sequence(F.lit(1), F.lit(max(left * right - n, 1)))
    return F.element_at(F.transform(landed, lambda v: F.when(v < n, v).otherwise(F.aggregate(outside, v, again))), 1)


def shard_place(row_number: Column, n: int, shards: int, seed: int) -> tuple[Column, Column]:
    """Shard and slot of a row number of a table of ``n`` rows."""
    place = permuted(row_number, n, seed)
    return F.pmod(place, F.lit(shards)).cast("int"), F.call_function("div", place, F.lit(shards))


def row_at(shard: Column, slot: Column, n: int, shards: int, seed: int) -> Column:
    """The row number that :func:`shard_place` puts at a shard's slot."""
    return permuted(slot * F.lit(shards) + shard, n, seed, back=True)


def numbered(rows: DataFrame, n: int, id_col: str, ties: Sequence[str] = ()) -> DataFrame:
    """``(number, row)``: the ``n`` rows as structs with their numbers from 0, by ids and then ``ties`` alone.

    Numbers run through groups of ids, made by a hash, one after the other, so no task sorts the whole table.
    """
    group = F.pmod(F.xxhash64(id_col), F.lit(min(n // GROUP_ROWS + 1, MOST_GROUPS)))
    sizes = rows.groupBy(group.alias("group")).agg(F.count("*").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("group", F.coalesce(earlier, F.lit(0)).alias("start"))
    order = Window.partitionBy("group").orderBy(*(F.col("row")[c] for c in [id_col, *ties]))
    ranked = rows.select(group.alias("group"), F.struct(*rows.columns).alias("row")).select(
        "group", "row", (F.row_number().over(order) - 1).alias("rank"))
    return ranked.join(starts, "group").select((F.col("start") + F.col("rank")).alias("number"), "row")


def deal_into_shards(rows: DataFrame, shards: int = 8, seed: int = 0, id_col: str = "doc_id",
                     ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 .. shards - 1) and ``slot`` (from 0 without gaps).

    Shards differ by one row at most. The result depends on the ids, the row
    count and the seed, not on how the table is stored. Rows that share an id, a
    null one included, are ordered by the columns in ``ties``; rows equal in these too may
    swap places. Columns that already have one of the three names are replaced.
    An empty table stays empty.
    """
    n = rows.count()
    shard, slot = shard_place(F.col("number"), n, shards, seed)
    added = {"row_number": F.col("number"), "shard": shard, "slot": slot}
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in added]
    return numbered(rows, n, id_col, ties).select(*kept, *(c.alias(name) for name, c in added.items()))


def write_shards(dealt: DataFrame, folder: str) -> None:
    """Write dealt rows as Parquet, one subfolder a shard, each file holding a run of slots in order."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
