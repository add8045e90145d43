import random
import re

import numpy as np

from tsforge.llm import decontamination as dc
from tsforge.llm.fm_index import FMIndex, suffix_order

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, window=10):
    out = {}
    for doc, text in docs:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            n = min(window, len(item))
            runs = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n and name is not None else set()
            for at in range(len(own) - n + 1):
                if tuple(own[at:at + n]) in runs:
                    hit |= set(range(at, at + n))
                    names.add(str(name))
        out[doc] = (len(own), sorted(hit), sorted(names))
    return out


def made_up_tables():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(12)] + ["été", "Ünd", "x-y"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([25, 12, 10, 9, 4, 30, 14])]
    items += [(100, ""), (101, None), (102, "-- !"), (None, "w1 w2"), (3, items[0][1]), (103, "same " * 15)]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "same " * 400), (4, "SAME," * 9)]
    for i in range(5, 80):
        text = [rng.choice(vocabulary + [f"u{rng.randrange(99)}"] * 3) for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.randrange(3)):
            source = words(rng.choice(items)[1])
            a = rng.randrange(len(source) + 1)
            at = rng.randrange(len(text) + 1)
            text[at:at] = [w.upper() for w in source[a:a + rng.randrange(8, 14)]]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    return docs, items


def test_matches_equal_plain_comparison(spark, monkeypatch):
    docs, items = made_up_tables()
    want = brute_force(docs, items)
    left = spark.createDataFrame([(*d, ["x"]) for d in docs], "doc_id long, text string, items array<string>")
    right = spark.createDataFrame(items, "item_id int, text string")

    def found():
        return {r.doc_id: (r.n_words, r.removed, r.items) for r in dc.benchmark_matches(left, right).collect()}

    assert found() == want
    monkeypatch.setattr(dc, "BLOCK_BYTES", 300)
    assert found() == want


def test_empty_benchmark_and_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    row = dc.benchmark_matches(docs, items).first()
    assert (row.n_words, row.removed, row.items) == (2, [], [])
    assert dc.benchmark_matches(docs.where("false"), items).count() == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for size, kinds in ((1, 1), (5, 1), (300, 2), (500, 7), (400, 200)):
        text = rng.integers(1, kinds + 1, size)
        assert suffix_order(text).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())
        index = FMIndex(text)
        phrases = rng.integers(1, kinds + 3, (50, 3))
        lengths = rng.integers(1, 4, 50)
        low, high = index.search(phrases, lengths)
        for i in range(50):
            phrase = phrases[i, 3 - lengths[i]:].tolist()
            want = [p for p in range(size) if text[p:p + lengths[i]].tolist() == phrase]
            assert sorted(index.locate(np.arange(low[i], high[i])).tolist()) == want


def test_cut_texts_hold_the_other_words(spark):
    docs, items = made_up_tables()
    want = brute_force(docs, items)
    left = spark.createDataFrame([("k", *d, [1]) for d in docs], "row string, doc_id long, text string, items array<int>")
    got = dc.without_benchmark(left, spark.createDataFrame(items, "item_id int, text string"))
    assert got.schema == left.schema
    for row, (doc, text) in zip(got.orderBy("doc_id").collect(), docs):
        assert (row.row, row.items) == ("k", [1])
        assert words(row.text) == [w for i, w in enumerate(words(text)) if i not in set(want[doc][1])]
        assert want[doc][1] or row.text == text
