import random
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tsforge.llm import near_duplicates as nd


def shingles(text, size=5):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        folded = folded.replace(blank, " ")
    words = [w for w in folded.split(" ") if w]
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, (i, s) in enumerate(sets):
        for j, t in sets[:a]:
            if s and t and 100 * len(s & t) >= 80 * len(s | t):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {(i, len(s), find(i)) for i, s in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"v{i}" for i in range(3000)]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "ONE  two"), (905, "one two three"),
            (906, "É a b c d e"), (907, "é a b c d e"), (908, "same " * 3000), (909, "same\x0b" * 40), (910, "a b c d e f")]
    key = 0
    for length in (5, 6, 9, 12, 30, 60, 150, 400, 1500):
        for _ in range(3):
            base = [rng.choice(vocabulary) for _ in range(length)]
            for _ in range(9):
                rows.append((key, " ".join(edited(rng, base, rng.randrange(0, 1 + length // 30)))))
                key += 1
    passage = [rng.choice(vocabulary) for _ in range(80)]
    for _ in range(60):
        rows.append((key, " ".join(passage + [rng.choice(vocabulary) for _ in range(rng.randrange(0, 90))])))
        key += 1
    rng.shuffle(rows)
    return rows


def test_components_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, set_id string, cluster int")
    got = nd.near_duplicate_components(docs.repartition(5))
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_blocks_find_the_links_that_one_block_finds(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(nd, "BLOCK_SIZE", 1500)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in nd.near_duplicate_components(docs).collect()} == brute_force(rows)


def test_empty_table(spark):
    assert nd.near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_the_signatures_they_need():
    rng = np.random.default_rng(3)
    for size in (6, 40, 170, 600, 5000):
        base = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        drop = int(size * 0.1)
        a, b = base[drop:], np.unique(np.concatenate((base[:-drop or None], rng.integers(0, 2**63, 1).astype(np.uint64))))
        if 5 * len(np.intersect1d(a, b)) < 4 * len(np.union1d(a, b)):
            continue
        of_a = {band: (need, set(s.tolist())) for band, need, s in nd.signatures(a, Fraction("0.8"))}
        of_b = {band: (need, set(s.tolist())) for band, need, s in nd.signatures(b, Fraction("0.8"))}
        assert any(len(of_a[k][1] & of_b[k][1]) >= max(of_a[k][0], of_b[k][0]) for k in of_a.keys() & of_b.keys())


def test_shared_signatures_across_batches():
    rows = [(1, 5), (1, 5), (2, 5), (2, 6), (2, 6), (2, 7), (3, 1), (4, 1), (4, 2), (5, 9)]
    want = sorted({(s, n) for s, n in rows if len({m for t, m in rows if t == s}) > 1})
    for size in range(1, 11):
        batches = [pa.RecordBatch.from_arrays(
            [pa.array([s for s, _ in part], pa.int64()), pa.array([n for _, n in part], pa.int64()),
             pa.array([0] * len(part), pa.int32())], ["sig", "set_id", "band"])
            for part in (rows[i:i + size] for i in range(0, len(rows), size))]
        got = [(s, n) for b in nd._shared_only(batches) for s, n in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
        assert got == want


def test_rows_that_share_an_id_are_told_apart_by_text_when_dropped(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(1, base), (1, base + " end"), (2, base + " more"), (2, "only here once and never again"), (3, None), (None, base)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, text_hash int")
    got = nd.without_near_copies(docs)
    assert got.columns == docs.columns
    left = [(r.doc_id, r.text) for r in got.collect()]
    assert len(left) == 4 and {rows[3], rows[4], rows[5]} < set(left) and len(set(left) & set(rows[:2])) == 1


def test_a_set_keeps_its_rarest_signatures(spark):
    held = {1: [10, 11, 12, 13], 2: [10, 11, 12, 14], 3: [12, 13, 14], 4: [12]}
    often = {10: 2, 11: 2, 12: 4, 13: 2, 14: 2}
    rows = [(sig, name, 5 << 24 | (3 if name < 3 else 2), often[sig]) for name, sigs in held.items() for sig in sigs]
    got = nd.rarest_signatures(spark.createDataFrame(rows, "sig long, set_id long, band int, often int")).collect()
    assert {n: {r.sig for r in got if r.set_id == n} for n in held} == {1: {10, 11}, 2: {10, 11}, 3: {13, 14}, 4: set()}


def test_shared_signatures_are_counted_across_batches(monkeypatch):
    monkeypatch.setattr(nd, "COMMON", 6)
    rng = random.Random(5)
    for _ in range(300):
        rows = sorted((rng.randrange(4), rng.randrange(12)) for _ in range(rng.randrange(30)))
        batches, at = [], 0
        while at < len(rows):
            part = rows[at:at + rng.randrange(9)]
            batches.append(part)
            at += len(part)
        arrow = [pa.RecordBatch.from_arrays([pa.array([r[0] for r in b], pa.int64()), pa.array([r[1] for r in b], pa.int64()),
                                             pa.array([7] * len(b), pa.int32())], ["sig", "set_id", "band"]) for b in batches]
        got = [tuple(r.values()) for b in nd._shared_only(iter(arrow)) for r in b.to_pylist()]
        names = {sig: {n for s, n in rows if s == sig} for sig, _ in rows}
        assert got == [(s, n, 7, min(6, len(names[s]))) for s in sorted(names) if len(names[s]) > 1 for n in sorted(names[s])]
