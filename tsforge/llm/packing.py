"""Packs tokenised documents into training sequences of a fixed capacity.

How pieces combine depends on their lengths alone, and there are no more
lengths than the capacity. So the packing is planned on the number of pieces of
each length, for the whole corpus at once, and then every piece looks up its
place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsforge.llm.encoder import encoder
from tsforge.llm.remembered import give_back
from tsforge.session import ensure_importable, materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids, ends = encoder(tokenizer).encode(part.column(1), end_id)
                rows = []
                for doc, first, end in zip(part.column(0).to_pylist(), [0, *ends.tolist()], ends.tolist()):
                    for k, start in enumerate(range(first, end, capacity)):
                        piece = ids[start:min(start + capacity, end)]
                        rows.append((doc, k, start - first, len(piece), zlib.crc32(piece)))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])
            give_back()
    return run


class Plan:
    """Places for the pieces of each length: equal places of consecutive ranks are one entry."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.entries: list[tuple[int, int, int, int]] = []
        self.ranks = [0] * (capacity + 1)
        self.gaps: dict[int, list[tuple[int, int]]] = {}
        self.free: list[int] = []

    def open(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def place(self, length: int, group: tuple[int, int], room: int) -> int:
        """Put one piece into each sequence of the group; returns the room that stays."""
        self.entries.append((length, self.ranks[length], group[0], self.capacity - room))
        self.ranks[length] += group[1]
        return room - length

    def leave(self, group: tuple[int, int], room: int) -> None:
        if group[1] and room:
            if room not in self.gaps:
                insort(self.free, room)
            self.gaps.setdefault(room, []).append(group)

    def take(self, length: int) -> tuple[tuple[int, int], int] | None:
        """Sequences with the smallest room that still holds a piece."""
        at = bisect_left(self.free, length)
        if at == len(self.free):
            return None
        room = self.free[at]
        group = self.gaps[room].pop()
        if not self.gaps[room]:
            del self.gaps[room], self.free[at]
        return group, room


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Plan sequences for ``counts[length]`` pieces of each length.

    Pieces over a third of the capacity meet at most in pairs: going down from
    the longest, each takes the longest partner that fits. Shorter pieces then
    go, longest first, to the smallest gap that holds them.
    """
    plan, left = Plan(capacity), dict(counts)
    large = sorted(n for n, c in left.items() if 3 * n > capacity and c)
    while large:
        length = large[-1]
        partner = large[bisect_left(large, capacity - length + 1) - 1] if large[0] <= capacity - length else 0
        if partner == length and left[length] == 1:
            partner = large[-2] if len(large) > 1 else 0
        count = left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length]
        group = plan.open(count)
        room = plan.place(length, group, capacity)
        left[length] -= count
        if partner:
            room = plan.place(partner, group, room)
            left[partner] -= count
        plan.leave(group, room)
        large = [n for n in large if left[n]] if not left[length] or partner and not left[partner] else large
    for length in sorted((n for n, c in left.items() if c), reverse=True):
        while left[length]:
            found = plan.take(length)
            if not found:
                found = plan.open(-(-left[length] // (capacity // length))), capacity
            (first, count), room = found
            each = min(room // length, left[length])
            filled = min(count, left[length] // each)
            plan.leave((first + filled, count - filled), room)
            for _ in range(each):
                room = plan.place(length, (first, filled), room)
            plan.leave((first, filled), room)
            left[length] -= each * filled
    return plan


def _look_up(shared):
    def run(batches):
        keys, sequence, offset = shared.value
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            places = sequence[at] + rank - (keys[at] & ((1 << 44) - 1)) if len(at) else sequence[:0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(places), pa.array(offset[at] if len(at) else offset[:0])],
                [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Give every document, or piece of a long one, its place in a training sequence.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizer file that every worker can open. A document is its ids followed by
    ``end_id``; a null or empty text is ``end_id`` alone. Documents longer than
    ``capacity`` are cut into pieces of that length, and only these. Returns
    ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``. Rows that
    repeat are packed as often as they come.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, end_id, capacity), PIECES))
    # pieces of one length are ranked in several groups, as a length may be very frequent
    pieces = pieces.withColumn("part", F.expr(f"pmod(hash(doc_id, piece), {spark.conf.get('spark.sql.shuffle.partitions')})"))
    sizes = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    plan = plan_packing(dict(sizes.groupBy("length").agg(F.sum("count")).toLocalIterator()), capacity)
    table = np.array(sorted(plan.entries), dtype=np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((table[:, 0] << 44 | table[:, 1], table[:, 2], table[:, 3]))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(order)).join(offsets, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before") - 1).alias("rank"))
    return ranked.mapInArrow(_look_up(shared), PIECES + ", sequence_id long, offset long")
