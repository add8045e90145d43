"""Removal of word passages that an earlier document already holds.

A count-min sketch tells in advance which windows can repeat at all. Each
window of words is counted under the smallest hash of the short runs inside
it, which equal windows share and neighbouring windows mostly too, so the
sketch holds few entries per document and still never underestimates a window.
Every input split makes its own sketch; they are merged slice by slice. A
second pass groups exactly, by 128-bit hashes, only the windows estimated to
occur in several documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsforge.llm.words import NOT_BLANK, Words, mix, word_chunks
from tsforge.session import ensure_importable, materialize

#: Words of the runs whose smallest hash stands for a window.
ANCHOR_WORDS = 10
SKETCH_ROWS, SLICE_BITS = 2, 20
#: Most cells of a sketch row, as a power of two. A fuller sketch passes more windows on; it never loses one.
MAX_ROW_BITS = 30
STARTS = pa.list_(pa.int32())


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window, and the smallest hash of the short runs inside it."""
    short = min(ANCHOR_WORDS, window)
    at, runs = words.runs(short)
    lowest = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    lowest[at] = runs
    reach, span = window - short + 1, 1
    while span < reach:  # after each pass an entry is the minimum of the next `span` ones
        step = min(span, reach - span)
        if step < len(lowest):
            lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
        span += step
    counts = np.diff(words.bounds)
    position = np.arange(len(words.hashes), dtype=np.int64)
    starts = position[np.repeat(words.bounds[1:], counts) - position >= window]
    return starts, lowest[starts]


def sketch_cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64)


def _sketch(window: int, bits: int):
    def run(batches):
        found = [np.zeros(0, dtype=np.uint64)]
        for batch in batches:
            for words in word_chunks(batch.column(0), NOT_BLANK):
                starts, anchors = window_anchors(words, window)
                doc = np.searchsorted(words.bounds, starts, side="right")
                # an anchor counts once in a document, however many windows it stands for
                order = np.lexsort((anchors, doc))
                doc, anchors = doc[order], anchors[order]
                found.append(anchors[np.concatenate(([True], (doc[1:] != doc[:-1]) | (anchors[1:] != anchors[:-1])))]
                             if len(anchors) else anchors)
        anchors = np.concatenate(found)
        width = min(bits, SLICE_BITS)
        for row in range(SKETCH_ROWS):
            cells, counts = np.unique(sketch_cells(anchors, row, bits), return_counts=True)
            cells = np.repeat(cells, np.minimum(counts, 2))  # more than two are as good as two
            part = cells >> width
            for i in np.unique(part):
                low, high = np.searchsorted(part, [i, i + 1])
                held = (cells[low:high] & ((1 << width) - 1)).astype(np.uint32).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row], pa.int32()), pa.array([int(i)], pa.int32()), pa.array([held], pa.binary())],
                    ["row", "slice", "cells"])
    return run


def _merge(width: int):
    def run(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << width, dtype=np.uint8)
        for held in table["cells"]:
            cells, times = np.unique(np.frombuffer(held.as_buffer(), dtype=np.uint32), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + times, 2)
        return pa.table({"row": table["row"][:1], "slice": table["slice"][:1],
                         "repeated": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})
    return run


def repeated_cells(docs: DataFrame, window: int) -> tuple[int, np.ndarray]:
    """Bits per row of the merged sketch, and for each row a bitmap of the cells counted at least twice.

    The sketch has about eight cells for each anchor, up to ``MAX_ROW_BITS``,
    which also bounds what comes to the driver and is broadcast.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchors = size / 6 / max(1, (window - ANCHOR_WORDS) / 2)
    bits = int(min(MAX_ROW_BITS, max(10, np.ceil(np.log2(8 * anchors + 1)))))
    width = min(bits, SLICE_BITS)
    slices = (docs.select("text").mapInArrow(_sketch(window, bits), "row int, slice int, cells binary")
              .groupBy("row", "slice").applyInArrow(_merge(width), "row int, slice int, repeated binary"))
    bitmap = np.zeros((SKETCH_ROWS, (1 << bits) // 8), dtype=np.uint8)
    for row, part, held in slices.toLocalIterator():
        bitmap[row, part * (1 << width) // 8:(part + 1) * (1 << width) // 8] = np.frombuffer(held, dtype=np.uint8)
    return bits, bitmap


def _estimated_repeated(bitmap: np.ndarray, bits: int, anchors: np.ndarray) -> np.ndarray:
    twice = np.ones(len(anchors), dtype=bool)
    for row in range(SKETCH_ROWS):
        cells = sketch_cells(anchors, row, bits)
        twice &= (bitmap[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return twice


def _settle(ids: np.ndarray, at: np.ndarray, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Which windows an earlier document of the same batch also holds."""
    order = np.lexsort((ids, h2, h1))
    fresh = np.concatenate(([True], (np.diff(h1[order]) != 0) | (np.diff(h2[order]) != 0)))
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    known = np.empty(len(order), dtype=bool)
    known[order] = ids[order] > ids[order][first]
    return known


def _candidates(window: int, bits: int, shared):
    """Windows estimated to repeat, by their hashes, and those whose earlier copy is in the same batch, by document.

    The former are at most one document's windows for each batch, so a passage
    found everywhere is shuffled once a batch and not once a document.
    """
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [(ids[:0], np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for words in word_chunks(batch.column(1), NOT_BLANK):
                starts, anchors = window_anchors(words, window)
                twice = _estimated_repeated(shared.value, bits, anchors)
                if twice.any():
                    doc = np.searchsorted(words.bounds, starts[twice], side="right") - 1
                    found.append((ids[words.first_row + doc], (starts[twice] - words.bounds[doc]).astype(np.int32),
                                  *(words.runs(window, seed)[1][twice].view(np.int64) for seed in (0, 1))))
            doc, at, h1, h2 = (np.concatenate(c) for c in zip(*found))
            if len(doc):
                known = _settle(doc, at, h1, h2)
                yield _rows(doc[~known], at[~known], h1[~known], h2[~known], pa.nulls(int((~known).sum()), STARTS))
                order = np.flatnonzero(known)[np.argsort(doc[known], kind="stable")]
                owner, first = np.unique(doc[order], return_index=True)
                starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(at[order]))
                # no window has a null hash, so these rows meet no other
                yield _rows(owner, pa.nulls(len(owner), pa.int32()), owner, pa.nulls(len(owner), pa.int64()), starts)
    return run


def _rows(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc_id", "at", "h1", "h2", "starts"])


def _without(words: list[bytes], starts: list[int], window: int) -> list[bytes]:
    removed = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(removed, starts, 1)
    np.add.at(removed, np.minimum(np.asarray(starts) + window, len(words)), -1)
    return [w for w, r in zip(words, np.cumsum(removed)) if not r]


def _cut(window: int):
    def run(batches):
        for batch in batches:
            counts, left, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                rest = _without(words, starts.as_py(), window) if starts.is_valid else words
                left.append(len(rest))
                kept.append(b" ".join(rest))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()),
                 pa.array([c - k for c, k in zip(counts, left)], pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, starts)``: where windows start that a document with a smaller id also holds."""
    spark = docs.sparkSession
    ensure_importable(spark)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    bits, bitmap = repeated_cells(docs, window)
    shared = spark.sparkContext.broadcast(bitmap)
    found = docs.mapInArrow(_candidates(window, bits, shared), "doc_id long, at int, h1 long, h2 long, starts array<int>")
    found = found.withColumn("first", F.min("doc_id").over(Window.partitionBy("h1", "h2")))
    return (found.where("starts is not null or doc_id > first")
            .groupBy("doc_id").agg(F.flatten(F.collect_list(F.coalesce("starts", F.array("at")))).alias("starts")))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word covered by a window of ``window`` words that starts in an earlier document too.

    ``docs`` needs ``doc_id`` and ``text``; earlier means a smaller ``doc_id``,
    and all windows are judged on the texts as given. Words end at blanks and
    are compared unchanged. Returns ``(doc_id, n_words, n_removed, kept_text)``
    for every row, ``kept_text`` holding the remaining words with one space
    between them. Null texts have no words; shorter texts than a window keep
    all; rows with a null ``doc_id`` are returned uncut; rows that share a
    ``doc_id`` count as one document and are cut at the same places.
    """
    starts = materialize(repeated_windows(docs, window))
    return docs.select("doc_id", "text").join(starts, "doc_id", "left").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_text string")
