import math
import random

import numpy as np
from pyspark.sql import functions as F

from tsforge.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, task string"


def brute_force(rows, every, scale=256, k=5):
    kept = {}
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            found = (label, [math.floor(scale * float(np.float32(x))) for x in vector])
            kept[i] = min(kept.get(i, found), found, key=lambda r: r[0])
    out = set()
    for a, (label, vector) in kept.items():
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in kept.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if kept[i][0] == label][:k]:
            fits = [i for i in order if kept[i][0] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:k], 1)}
    return out


def made_up_rows(n, dims, spread):
    rng = random.Random(n)
    centres = [[rng.gauss(0, spread) for _ in range(dims)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, spread / 2) for x in rng.choice(centres)], rng.randrange(3), "t") for i in range(n)]
    rows += [(n + i, rows[3][1], i % 3, "t") for i in range(90)]  # a group of copies under several labels
    rows += [(None, [1.0] * dims, 1, "t"), (1000, None, 1, "t"), (1010, [math.nan] * dims, 1, "t"), (1020, [None] * dims, 1, "t"),
             (1030, [math.inf] * dims, 1, "t"), (1040, [1.0] * dims, None, "t"), (1050, [], 1, "t"), (1060, [0.5], 2, "t"),
             (1070, [0.0] * dims, 0, "t")]
    return rows + [rows[0]] * 3


def test_negatives_equal_all_scores(spark, monkeypatch):
    for dims, spread in ((11, 0.2), (8, 900.0)):
        rows = made_up_rows(300, dims, spread)
        table = spark.createDataFrame(rows, SCHEMA).repartition(3)

        def found():
            return {tuple(r) for r in hn.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}

        want = brute_force(rows, 10)
        assert len(want) > 300 and found() == want
        monkeypatch.setattr(hn, "CANDIDATES", 150)
        monkeypatch.setattr(hn, "ANCHORS", 9)
        monkeypatch.setattr(hn, "ROWS_AT_ONCE", 16)
        monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 4)
        assert found() == want
        monkeypatch.undo()


def test_lookups_equal_products():
    rng = np.random.default_rng(5)
    for low, high in ((-3, 4), (-256, 257), (0, 1), (-1, 0), (-2 ** 40, 2 ** 40)):
        left, right = rng.integers(low, high, (6, 16)), rng.integers(low, high, (9, 16))
        planes = hn.bit_planes(right)
        assert (hn.from_planes(planes) == right).all()
        assert (hn.inner_products(hn.subset_sums(left), planes) == right @ left.T).all()


def test_empty_tables(spark):
    table = spark.createDataFrame(made_up_rows(10, 3, 1.0), SCHEMA)
    assert hn.mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hn.mine_hard_negatives(table, F.lit(False)).count() == 0
