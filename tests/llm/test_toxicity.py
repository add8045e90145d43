import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tsforge.llm import toxicity as tox
from tsforge.llm.remembered import remembered

VOCABULARY = ["river", "stone", "garden", "letter", "happy", "street", "window", "little", "coffee", "market"]
BAD = ["zorgling", "blimpish"]  # made-up stand-ins for insults


def made_up_rows(seed, count):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words, toxic = [rng.choice(VOCABULARY) for _ in range(rng.randrange(5, 60))], i % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(BAD))
        rows.append((i, " ".join(words), int(toxic if rng.random() > 0.03 else not toxic)))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    rows = made_up_rows(1, 400)
    disguised = ["river z0rgl1ng stone", "river z o r g l i n g stone", "river zoooorgling!! stone", "zorg.ling river",
                 "ZORGLING###", "street b l 1 m p i s h", "bl!mpi$h"]
    # made-up insults, set apart from their neighbours by nothing but the reader's knowledge of words
    disguised += ["you are a z o r g l i n g", "z o r g l i n g b l i m p i s h", "river z o r g l i n g.", "\"Z  O  R  G  L  I  N  G\"!",
                  "stone b\nl\ni\nm\np\ni\ns\nh", "h a p p y b l 1 m p i s h r i v e r"]
    disguised += ["river zorggling stone", "bliimpish", "z" + "0" * 90 + "rgling", "river z o r" + " g" * 70 + " l i n g stone",
                  "b" + "-" * 80 + "l1mpish", "h a p p y " * 30 + "b l i m p" + " i" * 200 + " s h"]
    clean = ["river stone", "", None, "a b c d e f", "12345 66777 $$$", "happyyy coffee" * 2000, "x" * 100000, "street 221 4th",
             "h a p p y r i v e r", "1 0 " * 2000]
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows] + [(1000 + i, t, 0) for i, t in enumerate(disguised)]
                                 + [(2000 + i, t, 0) for i, t in enumerate(clean)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y, "q") for i, _, y in rows[:300]] + [(5000, 1, "q"), (None, 1, "q"), (3, None, "q")],
                                   "doc_id long, toxic int, text string")
    return rows, {r.doc_id: r for r in tox.score_toxicity(docs, labels).collect()}


def test_held_out_texts(scored):
    rows, got = scored
    assert all((got[i].score >= 0.5) == (i % 4 == 0) for i, _, _ in rows[300:])


def test_disguised_words_are_restored(scored):
    _, got = scored
    assert [i for i in range(1000, 1019) if got[i].score < 0.5] == []


def test_clean_and_odd_texts_stay_below_half(scored):
    _, got = scored
    assert [i for i in range(2000, 2010) if not 0 <= got[i].score < 0.5] == []


def test_search_finds_the_cheapest_letters():
    rng = np.random.default_rng(0)
    restorer = tox.Restorer(rng.random((tox.SYMBOLS,) * 3).astype(np.float32) * 4)

    def ways(written, at=0):
        if at == len(written):
            return [("", 0.0)]
        sign, again = written[at], at and written[at - 1] == written[at]
        if sign.isalpha():
            moves = [(sign, 0.0)] + ([("", tox.REPEATED)] if again else [])
        else:
            drop = (tox.REPEATED if again else tox.ADDED) if sign in tox.LOOKALIKES else tox.INSERTED
            moves = [(c, tox.REPLACED) for c in tox.LOOKALIKES.get(sign, "")] + [("", drop)]
        return [(c + rest, cost + extra) for c, extra in moves for rest, cost in ways(written, at + 1)]

    def total(text, cost):
        s = [0, 0, *map(tox.symbol, text), 0]
        return cost + sum(float(restorer.costs[s[i], s[i + 1], s[i + 2]]) for i in range(len(s) - 2))

    for written in ("1d10t", "aaab", "s.t-u", "$$x11", "b00o0k", "|1!"):
        best = min(total(t, c) for t, c in ways(written))
        assert min(total(t, c) for t, c in ways(written) if t == restorer.decode(written)) == pytest.approx(best, abs=1e-4)


def test_listed_words_and_stems_in_a_tree():
    tree = tox.WordTree(frozenset({"abc", "ab", "zorgl-", "zorgling", "x-"}))

    def hit(word):
        node = 0
        for letter in word:
            node = tree.step(node, letter)
        return node in tree.ends

    assert [w for w in ("a", "ab", "abc", "abcd", "zorg", "zorgl", "zorgling", "zorgly", "x", "x-", "") if hit(w)] == [
        "ab", "abc", "zorgl", "zorgling", "zorgly", "x-"]


def test_words_are_counted_in_small_pieces():
    rows = made_up_rows(2, 2 * tox.COUNTED_TEXTS + 1)
    batch = pa.RecordBatch.from_arrays([pa.array([t for _, t, _ in rows]), pa.array([y for _, _, y in rows])], ["text", "toxic"])
    model = SimpleNamespace(value=np.ones((tox.SYMBOLS,) * 3, dtype=np.float32))

    def counted(batches):
        total = Counter()
        for found in batches:
            for r in found.to_pylist():
                total[r["word"], r["place"], "toxic"] += r["toxic"]
                total[r["word"], r["place"], "clean"] += r["clean"]
        return total

    pieces = list(tox._word_counts("pieces", model)([batch]))
    assert len(pieces) == 3
    assert counted(pieces) == counted(tox._word_counts("pieces", model)(batch.slice(i, 1) for i in range(len(rows))))


def test_letters_are_counted_without_memory_of_earlier_operators():
    first = remembered("earlier operator", object)
    found = next(tox._trigrams([pa.RecordBatch.from_arrays([pa.array(["river", None])], ["text"])]))
    assert sum(found.column("n").to_pylist()) == 5
    assert remembered("earlier operator", object) is not first


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert tox.score_toxicity(docs, labels).first().score < 0.5
    assert tox.score_toxicity(docs.where("false"), labels).count() == 0
