import random
import re

from tsforge.llm import repeated_passages as rp


def brute_force(rows, window):
    words = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    out = set()
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at:at + window])] < i:
                gone |= set(range(at, at + window))
        out.add((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


def made_up_rows():
    rng = random.Random(4)
    passages = [[f"p{rng.randrange(500)}" for _ in range(rng.randrange(40, 130))] for _ in range(6)]
    rows = [(500, None), (501, ""), (502, "word " * 49), (503, "again " * 200), (504, "again\x0b x " + "again " * 70)]
    for i in range(120):
        text = [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(0, 90))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage[rng.randrange(20):]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    rows += [(600, rows[20][1]), (601, rows[21][1]), (602, rows[21][1])]
    rng.shuffle(rows)
    return rows


def test_cuts_equal_plain_comparison(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, at int").repartition(4)
    for window in (50, 12, 3):
        got = {tuple(r) for r in rp.remove_repeated_passages(docs, window).collect()}
        assert got == brute_force(rows, window)


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(rp, "MAX_ROW_BITS", 10)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in rp.remove_repeated_passages(docs).collect()} == brute_force(rows, 50)


def test_rows_in_another_order_on_each_read(spark):
    rows = made_up_rows()

    def shuffled(batches):
        for batch in batches:
            yield batch.sample(frac=1.0)  # unseeded, so no two reads are alike

    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).mapInPandas(shuffled, "doc_id long, text string")
    assert {tuple(r) for r in rp.remove_repeated_passages(docs, 12).collect()} == brute_force(rows, 12)


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
