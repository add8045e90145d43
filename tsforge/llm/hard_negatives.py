"""Mines hard negatives: rows of another label that score almost as high as a positive.

Components are scaled to integers, so scores are exact. A candidate is stored
as bit planes, each packed into one byte for every eight dimensions. For an
anchor, the sums over all subsets of eight of its components are tabulated, so
a byte of a plane looks up its part of the score, and the planes are added up
with a shift in between.

Anchors and candidates are cut into groups of bounded size, and every pair of
groups is scored by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsforge.session import ensure_importable, materialize

#: Most candidates and anchors that one task scores, and those scored at once.
CANDIDATES, ANCHORS = 1 << 15, 1 << 13
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 1 << 11, 1 << 7
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` as 64-bit integers; what lies beyond their range becomes their limit."""
    found = np.floor(vectors.astype(np.float64) * scale)
    inside = np.clip(found, -2.0 ** 63, 2.0 ** 63 - 1024).astype(np.int64)
    return np.where(found >= 2.0 ** 63, HIGHEST, inside)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``(rows, planes, dims / 8)`` bytes of two's complement numbers, the lowest bits first and the sign last."""
    size = int((values ^ (values >> 63)).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((values >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in range(size)], axis=1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The numbers that :func:`bit_planes` packed, with zeros up to a multiple of eight dimensions."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    values = -bits[:, -1]
    for p in range(planes.shape[1] - 2, -1, -1):
        values = 2 * values + bits[:, p]
    return values


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``sums[g, b, a]``: the sum of anchor a's components 8g .. 8g + 7 at the bits that are set in b."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``(rows, anchors)`` inner products, by table lookups, additions and shifts."""
    total = np.zeros((len(planes), sums.shape[2]), dtype=sums.dtype)
    part = np.empty_like(total)
    top = planes.shape[1] - 1
    for p in range(top, -1, -1):
        total <<= 1
        for g in range(len(sums)):
            np.take(sums[g], planes[:, p, g], axis=0, out=part, mode="clip")
            if p == top:
                total -= part
            else:
                total += part
    return total


def _pack(scale: int):
    def run(batches):
        for batch in batches:
            vectors = batch.column(2)
            sizes = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes >= 0]).tolist():
                rows = np.flatnonzero(sizes == size)
                values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
                whole = np.isfinite(values.astype(np.float64)).all(axis=1)
                planes = bit_planes(scaled(values[whole], scale))
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(rows[whole])) for c in batch.columns[:2]),
                     pa.array(np.full(len(planes), planes.shape[1]), pa.int32()), pa.array([p.tobytes() for p in planes], pa.binary())],
                    ["vec_id", "label", "n_planes", "planes"])
    return run


def _unpacked(rows: pa.Table) -> np.ndarray:
    """Planes of all rows, brought to one number of planes and dimensions."""
    counts = rows["n_planes"].to_numpy()
    packed = rows["planes"].to_pylist()
    widths = np.array([len(p) for p in packed], dtype=np.int64) // np.maximum(counts, 1)
    found = np.zeros((len(packed), int(counts.max(initial=1)), int(widths.max(initial=0))), dtype=np.uint8)
    for count, width in set(zip(counts.tolist(), widths.tolist())):
        at = np.flatnonzero((counts == count) & (widths == width))
        part = np.frombuffer(b"".join(packed[i] for i in at), dtype=np.uint8).reshape(len(at), count, width)
        found[at, :count, :width] = part
        found[at, count:, :width] = part[:, -1:]
    return found


def first_below(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, asked: np.ndarray, ceiling: np.ndarray,
                floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each question, the first ``k`` entries of row ``asked`` with scores from ``ceiling`` down to ``floor``.

    ``rows``, ``scores`` and ``ids`` describe the entries; higher scores come
    first, then smaller ids. Returns pairs of question and entry.
    """
    kind = np.repeat([1, 0], [len(rows), len(asked)])  # a question stands before the entries of its ceiling
    order = np.lexsort((np.concatenate([ids, np.zeros_like(asked)]), kind,
                        ~np.concatenate([scores, ceiling]), np.concatenate([rows, asked])))
    entries = order[order < len(rows)]
    before = np.cumsum(order < len(rows))
    start = np.empty(len(asked), dtype=np.int64)
    start[order[order >= len(rows)] - len(rows)] = before[order >= len(rows)]
    question = np.repeat(np.arange(len(asked)), k)
    at = np.repeat(start, k) + np.tile(np.arange(k), len(asked))
    question, at = question[at < len(entries)], at[at < len(entries)]
    entry = entries[at]
    fits = (rows[entry] == asked[question]) & (scores[entry] >= floor[question])
    return question[fits], entry[fits]


def _score_blocks(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(anchor numbers, row numbers, scores[anchor, row])``, some anchors and rows at a time."""
    values, planes = from_planes(_unpacked(anchors)), _unpacked(rows)
    wide = max(values.shape[1], 8 * planes.shape[2])
    values = np.pad(values, ((0, 0), (0, wide - values.shape[1])))
    planes = np.pad(planes, ((0, 0), (0, 0), (0, wide // 8 - planes.shape[2])))
    most = int(np.abs(values.astype(np.float64)).sum(axis=1).max(initial=0)) << planes.shape[1]
    values = values.astype(np.int32 if most < 1 << 31 else np.int64)
    for a in range(0, len(values), ANCHORS_AT_ONCE):
        sums = subset_sums(values[a:a + ANCHORS_AT_ONCE])
        for r in range(0, len(planes), ROWS_AT_ONCE):
            found = np.ascontiguousarray(inner_products(sums, planes[r:r + ROWS_AT_ONCE]).T)
            yield np.arange(a, a + found.shape[0]), np.arange(r, r + found.shape[1]), found


def _positives(k: int):
    """The task's first ``k`` rows of each anchor's label, the anchor itself aside."""
    def run(_, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        held = [np.zeros((3, 0), dtype=np.int64)]
        for a, r, scores in _score_blocks(anchors, rows):
            same = (own_labels[a, None] == labels[r]) & (own[a, None] != ids[r])
            if len(r) > k:  # no more than these and their ties can be among the first k
                least = np.partition(np.where(same, scores, np.iinfo(scores.dtype).min), -k, axis=1)[:, -k]
                same &= scores >= least[:, None]
            i, j = np.nonzero(same)
            found = np.stack([a[i], r[j], scores[i, j].astype(np.int64)])
            asked = np.unique(found[0])
            _, entry = first_below(found[0], found[2], ids[found[1]], asked, np.full(len(asked), HIGHEST),
                                   np.full(len(asked), LOWEST), k)
            held.append(found[:, entry])
        anchor, row, score = np.concatenate(held, axis=1)
        return pa.table({"anchor_id": own[anchor], "positive_id": ids[row], "positive_score": score})
    return run


def _negatives(k: int, low: int, high: int):
    """The task's first ``k`` rows of other labels within the bounds of each anchor's positives."""
    def run(_, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_labels = anchors["label"].to_numpy()
        counts = anchors["positives"].combine_chunks().value_lengths().to_numpy()
        positives = anchors["positives"].combine_chunks().flatten()
        score = positives.field("positive_score").to_numpy()
        anchor = np.repeat(np.arange(len(counts)), counts)
        # Python's integers have no limit, so the bounds are exact for any score
        floor = np.array([min(max(-(-low * s // 100), LOWEST), HIGHEST) for s in score.tolist()], dtype=np.int64)
        ceiling = np.array([min(max(high * s // 100, LOWEST), HIGHEST) for s in score.tolist()], dtype=np.int64)
        least, most = np.full(len(counts), HIGHEST), np.full(len(counts), LOWEST)
        some = floor <= ceiling
        np.minimum.at(least, anchor[some], floor[some])
        np.maximum.at(most, anchor[some], ceiling[some])
        held = [np.zeros((3, 0), dtype=np.int64)]
        for a, r, scores in _score_blocks(anchors, rows):
            i, j = np.nonzero((own_labels[a, None] != labels[r]) & (scores >= least[a, None]) & (scores <= most[a, None]))
            asked = np.flatnonzero(some & (anchor >= a[0]) & (anchor <= a[-1]))
            question, entry = first_below(a[i], scores[i, j].astype(np.int64), ids[r[j]], anchor[asked],
                                          ceiling[asked], floor[asked], k)
            held.append(np.stack([asked[question], r[j[entry]], scores[i[entry], j[entry]].astype(np.int64)]))
        positive, row, found = np.concatenate(held, axis=1)
        return pa.table({"anchor_id": anchors["vec_id"].to_numpy()[anchor[positive]],
                         "positive_id": positives.field("positive_id").to_numpy()[positive],
                         "positive_score": score[positive], "negative_id": ids[row], "negative_score": found})
    return run


def _first(found: DataFrame, groups: list[str], score: str, row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                        high: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id`` and ``label``. Components count as ``floor(scale * x)``, and
    the score of a row is its inner product with the anchor. An anchor's
    positives are its first rows of the same label. A positive's negatives are
    the first rows of other labels that score from ``low`` to ``high`` percent
    of it. Higher scores come first, then smaller ids. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Of rows that share an id one counts, that of the
    smallest label. A shorter vector counts as ending in zeros. Sums wrap around
    like 64-bit integers. Without anchors, positives or negatives there are no rows.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    kind = vectors.schema["label"].dataType.simpleString()
    packed = vectors.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").mapInArrow(
        _pack(scale), f"vec_id long, label {kind}, n_planes int, planes binary")
    packed = materialize(packed.groupBy("vec_id").agg(F.min(F.struct("label", "n_planes", "planes")).alias("r"))
                         .select("vec_id", "r.*"))
    chosen = packed.where(is_anchor)
    n, n_anchors = packed.count(), chosen.count()
    row_groups = max(n // CANDIDATES + 1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // 500 + 1))
    anchor_groups = n_anchors // ANCHORS + 1

    def scored(anchors: DataFrame, score, columns: str) -> DataFrame:
        """Meet every group of anchors with every group of rows."""
        own, others = F.pmod(F.xxhash64("vec_id"), F.lit(row_groups)), F.sequence(F.lit(0), F.lit(anchor_groups - 1))
        rows = packed.withColumn("task", F.explode(F.transform(others, lambda a: a * row_groups + own)))
        own = F.pmod(F.xxhash64("vec_id"), F.lit(anchor_groups)) * row_groups
        anchors = anchors.withColumn("task", F.explode(F.transform(F.sequence(F.lit(0), F.lit(row_groups - 1)), lambda r: own + r)))
        # one partition a task, however little data there is: the work lies in the scoring
        left, right = (side.repartition(anchor_groups * row_groups, "task") for side in (anchors.toDF(*anchors.columns), rows))
        return left.groupBy("task").cogroup(right.groupBy("task")).applyInArrow(score, columns)

    ids = "anchor_id long, positive_id long, positive_score long"
    best = materialize(_first(scored(chosen, _positives(positives), ids), ["anchor_id"], "positive_score", "positive_id", positives))
    pairs = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = scored(chosen.join(pairs, "vec_id"), _negatives(negatives, low, high), f"{ids}, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
