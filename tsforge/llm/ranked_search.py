"""Ranks documents for the texts of a query set, skipping what cannot reach a result.

The documents of a task are indexed in segments of bounded size. A segment
keeps the postings of the query terms with their impacts, the largest impact of
each term, and, from the intersection of two terms' postings, the largest joint
impact of pairs. A query first adds up the terms that a document must hold at
least one of to enter its best results. The bound on what all other terms can
add is the least sum over ways to split them into single terms and pairs, which is
never above the sum of their own largest impacts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.llm.remembered import forget
from tsforge.llm.words import ALPHANUMERIC, word_chunks
from tsforge.session import ensure_importable

#: Text of queries sent to the tasks at once; a larger query set is answered in several passes.
BLOCK_BYTES = 4 << 20
#: Query terms in documents, with repeats, after which a segment is searched and a new one begun.
SEGMENT_TERMS = 1 << 20


class Queries:
    """Ids and distinct terms of the queries; queries that share an id are one."""

    def __init__(self, items: pa.Table):
        hashes = [words.hashes[a:b] for words in word_chunks(items["text"], ALPHANUMERIC, lower=True)
                  for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *hashes]))
        terms: dict[object, list[np.ndarray]] = {}
        for item, found in zip(items["item_id"].to_pylist(), hashes):
            terms.setdefault(item, []).append(found)
        self.ids = pa.array(terms, items.schema.field("item_id").type)
        self.terms = [np.searchsorted(self.vocabulary, np.unique(np.concatenate(t))) for t in terms.values()]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word among the query terms, or -1."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)


def _terms_of(queries: Queries, texts: pa.Array):
    """``(first row, terms of each document, document and number of each query term)`` of chunks of documents."""
    for words in word_chunks(texts, ALPHANUMERIC, lower=True):
        sizes = np.diff(words.bounds)
        numbers = queries.numbers(words.hashes)
        known = np.flatnonzero(numbers >= 0)
        yield words.first_row, sizes, np.repeat(np.arange(len(sizes)), sizes)[known], numbers[known]


def _count(shared):
    """Documents with terms (key -1), all their terms (-2) and documents holding each query term."""
    def run(batches):
        forget()
        queries = shared.value
        width = max(1, len(queries.vocabulary))
        found, docs, terms = np.zeros(width, dtype=np.int64), 0, 0
        for batch in batches:
            for _, sizes, doc, term in _terms_of(queries, batch.column(0)):
                docs, terms = docs + int((sizes > 0).sum()), terms + int(sizes.sum())
                found += np.bincount(np.unique(doc * width + term) % width, minlength=width)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-1, -2], held])),
                                          pa.array(np.concatenate([[docs, terms], found[held]]))], ["key", "count"])
    return run


@dataclass
class Weights:
    """Weight of each query term, and what a document's length is measured by."""

    weight: np.ndarray
    docs: int
    terms: int

    def impacts(self, term: np.ndarray, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Part of the score from a term that a document of ``size`` terms holds ``count`` times."""
        length = 50 + 50 * size * self.docs // self.terms
        return self.weight[term] * (1_000_000_000 * count // (1000 * count + 20 * length))


class Segment:
    """Postings of some documents, with the largest impacts of terms and of the queries' pairs."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, sizes: np.ndarray, weights: Weights, pairs: np.ndarray):
        key, count = np.unique(term * len(sizes) + doc, return_counts=True)
        term, self.doc = np.divmod(key, len(sizes))
        self.impact = weights.impacts(term, count, sizes[self.doc])
        self.starts = np.searchsorted(term, np.arange(len(weights.weight) + 1))
        self.largest = np.zeros(len(weights.weight), dtype=np.int64)
        np.maximum.at(self.largest, term, self.impact)
        self.scores = np.zeros(len(sizes), dtype=np.int64)
        self.joint = {(a, b): self._joint(a, b) for a, b in pairs.tolist()}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.doc[own], self.impact[own]

    def _joint(self, a: int, b: int) -> int:
        """The most that two terms add to one document."""
        alone = int(max(self.largest[a], self.largest[b]))
        (few, low), (many, high) = sorted((self.postings(a), self.postings(b)), key=lambda p: len(p[0]))
        if not len(few):
            return alone
        at = np.minimum(np.searchsorted(many, few), len(many) - 1)
        both = many[at] == few
        return max(alone, int((low + high[at])[both].max(initial=0)))

    def bounds(self, terms: list[int], paired: bool = True) -> list[int]:
        """``bounds[i]``: no document gets more from the first ``i`` terms together."""
        found = [0]
        for i, term in enumerate(terms):
            most = found[i] + int(self.largest[term])
            found.append(min(most, found[i - 1] + self.joint[terms[i - 1], term]) if i and paired else most)
        return found

    def search(self, terms: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores; ``terms`` are in the order of their pairs."""
        bounds = self.bounds(terms)
        needed = next((i for i in range(len(terms), 0, -1) if bounds[i] < least), 0)
        for term in terms[needed:]:
            doc, impact = self.postings(term)
            self.scores[doc] += impact
        docs = np.flatnonzero(self.scores)
        scores = self.scores[docs]
        self.scores[docs] = 0
        for i in range(needed, 0, -1):
            able = scores + bounds[i] >= least
            docs, scores = docs[able], scores[able]
            doc, impact = self.postings(terms[i - 1])
            if len(doc) and len(docs):
                at = np.minimum(np.searchsorted(doc, docs), len(doc) - 1)
                scores = scores + np.where(doc[at] == docs, impact[at], 0)
        able = scores >= max(least, 1)
        return docs[able], scores[able]


def _search(shared, k: int):
    def run(batches):
        forget()
        queries, weights = shared.value
        orders = [t[np.argsort(weights.weight[t], kind="stable")].tolist() for t in queries.terms]
        pairs = np.array(sorted({p for order in orders for p in zip(order, order[1:])}), dtype=np.int64).reshape(-1, 2)
        best = [np.zeros((2, 0), dtype=np.int64) for _ in orders]
        held, ids, sizes = [], [], []

        def search():
            if held:
                names = np.concatenate(ids)
                segment = Segment(*map(np.concatenate, zip(*held)), np.concatenate(sizes), weights, pairs)
                for i, order in enumerate(orders):
                    docs, scores = segment.search(order, int(best[i][0, -1]) if best[i].shape[1] == k else 0)
                    if len(docs):
                        found = np.concatenate([best[i], np.stack([scores, names[docs]])], axis=1)
                        best[i] = found[:, np.lexsort((found[1], -found[0]))[:k]]
            for part in (held, ids, sizes):
                part.clear()

        gathered = documents = 0
        for batch in batches:
            for first, size, doc, term in _terms_of(queries, batch.column(1)):
                held.append((doc + documents, term))
                ids.append(batch.column(0).slice(first, len(size)).to_numpy())
                sizes.append(size)
                gathered, documents = gathered + len(doc), documents + len(size)
                if gathered >= SEGMENT_TERMS or documents >= SEGMENT_TERMS:
                    search()
                    gathered = documents = 0
        search()
        item = np.repeat(np.arange(len(best)), [b.shape[1] for b in best])
        score, doc = np.concatenate([np.zeros((2, 0), dtype=np.int64), *best], axis=1)
        yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(item)), pa.array(doc), pa.array(score)],
                                         ["item_id", "doc_id", "score"])
    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for every query text: ``(item_id, rank, doc_id, score)``, ranks from 1.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. Terms are runs of digits, letters and non-ASCII characters, A-Z
    counting as a-z. A document's score sums, over the distinct terms of the
    query, the term's weight (higher the fewer documents hold it) times its
    saturating, length-normalised frequency, all in integers. Only scores above
    0 count; equal ones go by ascending ``doc_id``.

    A text without terms, null and empty ones included, finds nothing and is never found. Documents without an
    id are left out of the results, but count in the weights; those that repeat
    are ranked as often as they come. Items that share an id are one query, and so are those without one.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    items = items.where("text is not null").select("item_id", "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    schema = T.StructType([items.schema["item_id"], T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        queries = Queries(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        counted = docs.select("text").mapInArrow(_count(spark.sparkContext.broadcast(queries)), "key long, count long")
        counts = dict(counted.groupBy("key").agg(F.sum("count")).toLocalIterator())
        n = counts.get(-1, 0)
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1)))
                           for t in range(len(queries.vocabulary))], dtype=np.int64)
        shared = spark.sparkContext.broadcast((queries, Weights(weight, n, max(1, counts.get(-2, 0)))))
        part = named.mapInArrow(_search(shared, k), schema)
        found = found.unionByName(part) if found else part
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
