"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its letter n-grams, hashed to a fixed number of
features and normalised. The texts of a language fall into a few clusters, and a
new text takes the language of the centroid with the highest cosine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsforge.session import ensure_importable

FEATURES, ORDERS = 1 << 14, 3
#: Texts per language that the clusters are fitted on, about; document frequencies come from all.
SAMPLE, CLUSTERS = 800, 4


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def text_features(text: str | None) -> np.ndarray | None:
    """Counts of letter n-grams; a run of other characters is one blank. None without any letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    codes = codes[np.concatenate(([True], letter[1:] | letter[:-1]))]
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    found, held = np.zeros(FEATURES, dtype=np.int64), np.zeros(len(codes), dtype=np.uint32)
    for order in range(min(ORDERS, len(codes))):
        size = len(codes) - order
        held = held[:size] * np.uint32(0x01000193) + codes[order:] + np.uint32(order)
        found += np.bincount((held * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=FEATURES)
    return found


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    found = counts.astype(np.float32) * idf
    return found / np.maximum(np.linalg.norm(found, axis=-1, keepdims=True), 1e-9)


def _document_frequencies(batches):
    total, texts = np.zeros(FEATURES, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            counts = text_features(text.as_py())
            if counts is not None:
                total += counts > 0
                texts += 1
    # feature -1 counts the texts
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, FEATURES)), pa.array(np.concatenate(([texts], total)))], ["feature", "n"])


def _cluster(idf_shared):
    def run(table: pa.Table) -> pa.Table:
        counts = [c for c in map(text_features, table.sort_by("doc_id")["text"].to_pylist()) if c is not None]
        if not counts:
            return pa.table({"lang": pa.array([], pa.string()), "centroid": pa.array([], pa.binary()),
                             "nearest": pa.array([], pa.float64())})
        vectors = _vectors(np.stack(counts), idf_shared.value)
        del counts
        centroids = vectors[:1]
        while len(centroids) < min(CLUSTERS, len(vectors)):  # begin with texts far from those taken so far
            centroids = np.vstack((centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]))
        for _ in range(10):
            nearest = (vectors @ centroids.T).argmax(axis=1)
            sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c
                             for i, c in enumerate(centroids)])
            centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        cosine = (vectors @ centroids.T).max(axis=1)
        return pa.table({"lang": table["lang"].take(pa.array([0] * len(centroids))),
                         "centroid": pa.array([c.astype("<f4").tobytes() for c in centroids], pa.binary()),
                         "nearest": pa.array([float(np.quantile(cosine, 0.01))] * len(centroids))})
    return run


def _predict(shared):
    def run(batches):
        idf, languages, centroids, floors = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                counts = [text_features(t) for t in part.column(1).to_pylist()]
                rows = [i for i, c in enumerate(counts) if c is not None]
                names, scores, far = ["und"] * len(counts), [0.0] * len(counts), [True] * len(counts)
                if rows and len(languages):
                    cosine = _vectors(np.stack([counts[i] for i in rows]), idf) @ centroids.T
                    for i, k, c in zip(rows, cosine.argmax(axis=1).tolist(), cosine.max(axis=1).tolist()):
                        names[i], scores[i], far[i] = languages[k], min(1.0, max(0.0, c)), c < floors[k]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(far)],
                    ["doc_id", "lang_pred", "score", "rejected"])
    return run


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text of ``docs``.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; rows without a
    language are ignored. Returns ``(doc_id, lang_pred, score, rejected)``:
    ``score`` is the cosine to the nearest centroid, and ``rejected`` says that
    the text lies farther from it than 99 in 100 of that language's own texts,
    so the prediction should not be trusted. Texts that are null, empty or
    without a letter are ``und`` with score 0, as are all if nothing is labelled.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    counted = {r.feature: r.n for r in labelled.select("text").mapInArrow(_document_frequencies, "feature long, n long")
               .groupBy("feature").agg(F.sum("n").alias("n")).toLocalIterator()}
    seen = np.array([counted.get(i, 0) for i in range(FEATURES)])
    idf = np.log((1 + counted.get(-1, 0)) / (1 + seen)).astype(np.float32) + 1
    sizes = labelled.groupBy("lang").count()  # a row for each language, so small enough to broadcast
    sample = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("count") < SAMPLE * (1 << 20))
    fitted = sample.select("lang", "doc_id", "text").groupBy("lang").applyInArrow(
        _cluster(spark.sparkContext.broadcast(idf)), "lang string, centroid binary, nearest double").orderBy("lang").collect()
    centroids = np.stack([np.frombuffer(r.centroid, "<f4") for r in fitted]) if fitted else np.zeros((0, FEATURES), "f4")
    shared = spark.sparkContext.broadcast((idf, [r.lang for r in fitted], centroids, [r.nearest for r in fitted]))
    return docs.select("doc_id", "text").mapInArrow(
        _predict(shared), "doc_id long, lang_pred string, score double, rejected boolean")
