"""Finds and cuts benchmark passages in training documents.

Every input batch of documents is a shard with its own full-text index. Words
that no benchmark item uses cannot lie in a match, so a shard keeps only its
stretches of benchmark words; all others are one separator. The windows of the
items are then searched backwards in the index, all at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsforge.llm.fm_index import FMIndex
from tsforge.llm.remembered import forget
from tsforge.llm.words import ALPHANUMERIC, word_chunks
from tsforge.session import ensure_importable

#: Benchmark text sent to the tasks at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 32 << 20
#: Indexed words after which a shard's index is searched and a new one begun.
SHARD_WORDS = 1 << 20


class Phrases:
    """Distinct windows of benchmark items as word numbers from 2 on; 1 is the separator."""

    def __init__(self, items: pa.Table, window: int):
        names = items["item_id"].to_pylist()
        runs: dict[tuple, set[str]] = {}
        hashes: list[np.ndarray] = []
        for words in word_chunks(items["text"], ALPHANUMERIC, lower=True):
            hashes += [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, dtype=np.uint64)
        for name, item in zip(names, hashes):
            item = (np.searchsorted(self.vocabulary, item) + 2).tolist()
            for at in range(max(1, len(item) - window + 1) if item else 0):
                runs.setdefault(tuple(item[at:at + window]), set()).add(name)
        self.items = list(runs.values())
        self.lengths = np.array([len(r) for r in runs], dtype=np.int64)
        self.words = np.zeros((len(runs), window), dtype=np.int64)
        for i, run in enumerate(runs):
            self.words[i, window - len(run):] = run
        self.shortest = int(self.lengths.min()) if len(runs) else 0

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 2, 1)


def _stretches(numbers: np.ndarray, bounds: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of the stretches that can hold a phrase, with a separator after each, and their positions."""
    known = np.concatenate(([False], numbers > 1, [False]))
    cut = np.zeros(len(numbers) + 1, dtype=bool)
    cut[bounds] = True
    starts = np.flatnonzero(known[1:] & (~known[:-1] | cut))
    ends = np.flatnonzero(known[:-1] & (~known[1:] | cut))
    long_enough = ends - starts >= shortest
    starts, sizes = starts[long_enough], (ends - starts)[long_enough] + 1
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    offsets = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(offsets, sizes) + np.repeat(starts, sizes)
    text = np.append(numbers, 1)[at]
    text[offsets + sizes - 1] = 1
    return text, at


def _search(phrases: Phrases, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and phrase of every occurrence."""
    index = FMIndex(text)
    low, high = index.search(phrases.words, phrases.lengths)
    counts = high - low
    phrase = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
    return at[index.locate(rows)], phrase


def _scan(shared, keep_text: bool, cut: bool):
    def run(batches):
        forget()
        phrases = shared.value
        for batch in batches:
            counts, kept, held, done = [np.zeros(1, dtype=np.int64)], [], 0, 0
            places, which = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]

            def search():
                if kept:
                    found = _search(phrases, np.concatenate([t for t, _ in kept]), np.concatenate([a for _, a in kept]))
                    places.append(found[0])
                    which.append(found[1])
                    kept.clear()

            for words in word_chunks(batch.column(1), ALPHANUMERIC, lower=True):
                counts.append(np.diff(words.bounds))
                if phrases.items and len(words.hashes):
                    text, at = _stretches(phrases.numbers(words.hashes), words.bounds, phrases.shortest)
                    if len(text):
                        kept.append((text, at + done))
                        held += len(text)
                    if held >= SHARD_WORDS:
                        search()
                        held = 0
                done += len(words.hashes)
            search()
            bounds = np.cumsum(np.concatenate(counts))
            place, phrase = np.concatenate(places), np.concatenate(which)
            doc = np.searchsorted(bounds, place, side="right") - 1
            removed, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for i in np.unique(doc).tolist():
                mine = doc == i if len(doc) < 64 else np.flatnonzero(doc == i)
                hit = {w for p, n in set(zip((place[mine] - bounds[i]).tolist(), phrases.lengths[phrase[mine]].tolist()))
                       for w in range(p, p + n)}
                removed[i] = sorted(hit | set(removed[i]))
                items[i] = sorted(set(items[i]).union(*(phrases.items[p] for p in set(phrase[mine].tolist()))))
            found = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1) if keep_text else pa.nulls(batch.num_rows, pa.string()),
                 pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string())), *batch.columns[5:]], batch.schema.names)
            yield _cut(found) if cut else found
    return run


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with the words at ``removed``, and all between neighbouring ones, cut out of ``text``."""
    texts = batch.column(1).to_pylist()
    for i, removed in enumerate(batch.column(3).to_pylist()):
        if removed:
            (words,) = word_chunks(pa.array([texts[i]]), ALPHANUMERIC)
            at = np.array(removed)
            gaps = np.flatnonzero(np.diff(at) > 1)
            first, last = at[np.append(0, gaps + 1)], at[np.append(gaps, len(at) - 1)]
            ends = np.append(words.starts[first], len(words.data))
            texts[i] = b"".join(words.data[a:b].tobytes() for a, b in zip(np.append(0, words.ends[last]), ends)).decode()
    return batch.set_column(1, "text", pa.array(texts, pa.string()))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep_all: bool = False,
                      cut: bool = False) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Words are runs of digits, letters and non-ASCII characters, A-Z
    counting as a-z. An item matches where ``window`` of its consecutive words
    occur, or all of them if it has fewer; an item without words, or without an
    id, never matches. Returns one row per document: ``doc_id``, ``text`` (null
    unless ``keep_all``), ``n_words``, ``removed`` (positions of words inside
    matches, ascending) and ``items`` (matching ids as text, ascending); with
    ``keep_all`` also ``row``, a struct of the other columns, and with ``cut``
    the matches are cut out of ``text``. Null and empty
    texts have no words. A large benchmark is searched in blocks, one after the
    other in the same pass over the documents.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")] if keep_all else []
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("removed"), F.array().cast("array<string>").alias("items"),
                        *([F.struct(*others).alias("row")] if others else []))
    schema = found.schema
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(Phrases(part, window))
        last = block == blocks - 1
        found = found.mapInArrow(_scan(shared, keep_all or not last, cut and last), schema)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with all its rows and columns, the matched passages cut out of ``text``.

    A passage goes from the start of its first word to the end of its last;
    overlapping and touching ones are cut as one.
    """
    return benchmark_matches(docs, benchmark, window, keep_all=True, cut=True).select(
        *(c if c in ("doc_id", "text") else F.col("row").getField(c).alias(c) for c in docs.columns))
