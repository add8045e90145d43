import hashlib
import random

from tsforge.llm import exact_duplicates as ed


def brute_force(rows):
    groups = {}
    for i, t in rows:
        t = t or ""
        groups.setdefault("".join(c for c in t if c not in " \t\n\x0b\x0c\r"), []).append((-len(t), i))
    return {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}


def made_up_rows():
    rng = random.Random(8)
    texts = [None, "", " \n", "a b", "ab ", "a b", "é 漢 \U0001f600", "x" * 50000] + [f"text {i}" for i in range(200)]
    rows = [(i, rng.choice(texts)) for i in range(400)]
    rows += [(i, rng.choice(["hot  copy", "hotcopy", "hot copy"])) for i in range(400, 700)]
    return rows


def test_groups_equal_plain_comparison(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, b"x", 1) for r in rows], "doc_id long, text string, digest binary, page int")
    want = brute_force(rows)
    assert {tuple(r) for r in ed.exact_duplicate_groups(docs).collect()} == want
    monkeypatch.setattr(ed, "BUCKET_ENTRIES", 20)  # splits buckets, and pages those full of one key
    assert {tuple(r) for r in ed.exact_duplicate_groups(docs).collect()} == want


def test_frequent_texts_do_not_deepen_the_directory(spark):
    texts = ["full"] * 1000 + ["nearly full"] * 63 + [f"text {i}" for i in range(4000)]
    entries = ed.text_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    own, depth, directory = ed.build_directory(spark, entries, 64)
    assert own.count() == 2 and depth <= 8
    assert sorted(r.pages for r in directory.where("slot < 0").collect()) == [1, 16]


def test_empty_table(spark):
    assert ed.exact_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_that_share_an_id_are_told_apart_by_text(spark):
    rows = [(1, "a b", 0), (1, "ab", 1), (1, "a b", 2), (2, "ab", 3), (2, "only here", 4), (3, "plain", 5), (None, "ab", 6), (4, None, 7), (5, " ", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    got = ed.without_exact_copies(docs)
    assert got.columns == docs.columns
    # empty texts are copies of each other, and the longer one stays
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, "ab"), (1, "a b"), (2, "only here"), (3, "plain"), (5, " ")]
    assert ed.without_exact_copies(docs.where("doc_id = 3")).count() == 1
