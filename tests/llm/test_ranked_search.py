import math
import random
import re
from collections import Counter

import numpy as np

from tsforge.llm import queries, ranked_search as rs

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k=50):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        found = []
        for doc, counts in held:
            length = 50 + 50 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 20 * length))
                        for t in wanted if counts[t])
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def made_up_tables():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["été", "Ünd", "7"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(120)] + [(400, None), (401, ""), (402, "?!"), (None, text(9)), (3, docs[3][1])]
    items = [(i, text(rng.randrange(1, 30))) for i in range(25)] + [(50, docs[7][1]), (51, None), (52, ""), (53, "unseen W1 w1"),
                                                                  (None, "w2 w9"), (0, "w250 w251")]
    return docs, items


def test_ranks_equal_all_scores(spark, monkeypatch):
    docs, items = made_up_tables()
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    right = spark.createDataFrame(items, "item_id long, text string")

    def found(k):
        return sorted((tuple(r) for r in rs.rank_documents(left, right, k).collect()), key=str)

    assert found(50) == brute_force(docs, items)
    monkeypatch.setattr(rs, "SEGMENT_TERMS", 200)
    monkeypatch.setattr(rs, "BLOCK_BYTES", 900)
    monkeypatch.setattr("tsforge.llm.words.CHUNK_BYTES", 500)
    assert found(3) == brute_force(docs, items, 3)
    assert rs.rank_documents(left.where("false"), right).count() == rs.rank_documents(left, right.where("false")).count() == 0


def test_pair_bounds_hold_and_are_tighter():
    rng = np.random.default_rng(3)
    sizes = rng.integers(5, 60, 200)
    doc = np.repeat(np.arange(200), sizes)
    term = np.minimum(rng.geometric(0.1, len(doc)), 30) - 1
    weights = rs.Weights(rng.integers(100, 5000, 30), 200, int(sizes.sum()))
    order = np.argsort(weights.weight, kind="stable").tolist()
    segment = rs.Segment(doc, term, sizes, weights, np.array(list(zip(order, order[1:]))))
    plain, paired = segment.bounds(order, paired=False), segment.bounds(order)
    scores = np.zeros(200, dtype=np.int64)
    for i, t in enumerate(order, 1):
        docs, impact = segment.postings(t)
        scores[docs] += impact
        assert scores.max() <= paired[i] <= plain[i]
    assert paired[-1] < plain[-1]
    for least in (0, int(np.median(scores)), int(scores.max())):
        docs, found = segment.search(order, least)
        assert docs.tolist() == np.flatnonzero(scores >= max(least, 1)).tolist() and (found == scores[docs]).all()


def test_benchmark_report(spark, tmp_path):
    spark.createDataFrame([(1, "red fox"), (2, "red hen"), (3, "owl")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(9, "The fox, red")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert [(r.item_id, r.rank, r.doc_id) for r in queries.ranked_documents(spark, str(tmp_path)).collect()] == [(9, 1, 1), (9, 2, 2)]
