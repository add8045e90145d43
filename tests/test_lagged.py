import numpy as np
import pytest
from pyspark.sql import functions as F

from tsforge.operators import lagged


def test_products_equal_those_of_stored_windows(spark):
    rng = np.random.default_rng(2)
    data = {k: rng.normal(5, 2, (n, 2)) for k, n in ((1, 53), (2, 10), (3, 4), (4, 3), (5, 1))}
    rows = [(k, i, *map(float, v), i // 20) for k, values in data.items() for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "k long, pos long, a double, b double, part int").repartition(5)
    got = {(r.k, r.part): r for r in lagged.cross_products(series, ["k"], ["a", "b"], 3, part="part", block_rows=10).collect()}
    want = {}
    for k, values in data.items():
        for t in range(3, len(values)):
            z = np.concatenate([[1], values[t - 3:t + 1, 0][::-1], values[t - 3:t + 1, 1][::-1]])
            n, total = want.get((k, t // 20), (0, 0))
            want[k, t // 20] = n + 1, total + np.outer(z, z)
    assert set(got) == set(want)
    for key, (n, total) in want.items():
        assert got[key].rows == n and got[key].products == pytest.approx(total.ravel().tolist(), rel=1e-12)
    whole = lagged.cross_products(series, ["k"], ["a", "b"], 3).where("k = 1").first()
    assert whole.rows == 50 and whole.products == pytest.approx(sum(t for (k, _), (_, t) in want.items() if k == 1).ravel().tolist())


def test_rescaled_products_and_weights():
    rng = np.random.default_rng(7)
    z = np.column_stack([np.ones(90), rng.normal(50, 9, (90, 4))])
    low, span = np.array([0, 40, 3, -5, 50.0]), np.array([1, 30, 2, 9, 1.0])
    scaled = (z - low) / span
    assert np.allclose(lagged.rescaled(z.T @ z, low, span), scaled.T @ scaled)
    want = np.linalg.lstsq(scaled[:, [0, 2, 4]], scaled[:, 1], rcond=None)[0]
    assert np.allclose(lagged.solve(scaled.T @ scaled, [0, 2, 4], 1), want)


def test_no_rows(spark):
    series = spark.range(2).select(F.lit(1).alias("k"), F.col("id").alias("pos"), F.lit(1.0).alias("a"))
    assert lagged.cross_products(series, ["k"], ["a"], 5).count() == 0
    assert lagged.cross_products(series.where("false"), ["k"], ["a"], 5).count() == 0
