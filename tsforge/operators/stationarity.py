"""Augmented Dickey-Fuller unit-root test per keyed series.

The regression of ``Δy[t]`` on a constant, ``y[t−1]`` and ``Δy[t−1..t−p]`` is
solved from the sums of cross products of these columns, one small matrix per
key. Every candidate lag uses a part of that matrix. Lags differ in the first
rows they can use, so a key also keeps its first few values, from which the
products of just these rows are added.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.operators.lagged import Views, cross_products, solve

# MacKinnon (1994) p-value surface for the constant-only ADF regression, one
# integrated variable: bounds of the statistic, the switch point between the two
# branches, and the normal-quantile polynomials (lowest power first).
TAU_MAX = 2.74
TAU_MIN = -18.83
TAU_STAR = -1.61
TAU_SMALL_P = (2.1659, 1.4412, 0.038269)
TAU_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010) critical-value response surfaces b0 + b1/T + b2/T² + b3/T³,
# constant-only regression, one variable, at 1%, 5% and 10%.
CRIT_1 = (-3.43035, -6.5393, -16.786, -79.433)
CRIT_5 = (-2.86154, -2.8903, -4.234, -40.040)
CRIT_10 = (-2.56677, -1.5384, -2.809, 0.0)

ADF_SCHEMA = T.StructType([
    T.StructField("adf_stat", T.DoubleType()),
    T.StructField("adf_pvalue", T.DoubleType()),
    T.StructField("adf_lag", T.IntegerType()),
    T.StructField("adf_nobs", T.LongType()),
    T.StructField("crit_1", T.DoubleType()),
    T.StructField("crit_5", T.DoubleType()),
    T.StructField("crit_10", T.DoubleType()),
    T.StructField("stationary", T.BooleanType()),
])


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_pvalue(tau: float) -> float:
    if tau > TAU_MAX:
        return 1.0
    if tau < TAU_MIN:
        return 0.0
    coef = TAU_SMALL_P if tau <= TAU_STAR else TAU_LARGE_P
    return normal_cdf(sum(c * tau ** i for i, c in enumerate(coef)))


def mackinnon_crit(nobs: int) -> tuple[float, float, float]:
    def surface(b):
        return b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3
    return surface(CRIT_1), surface(CRIT_5), surface(CRIT_10)


def max_lag_for(n: int) -> int:
    """Schwert's rule, capped so that enough rows remain: ``min(ceil(12·(n/100)^¼), n div 2 − 2)``."""
    return min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)


def max_lag_col(n: F.Column) -> F.Column:
    return F.least(F.ceil(F.lit(12.0) * F.pow(n / 100.0, 0.25)), F.floor(n / 2) - 2).cast("int")


def regression_rows(views: Views) -> np.ndarray:
    """``[1, y[t−1], Δy[t−1], Δy[t−2], ..., Δy[t]]`` from ``y[t], y[t−1], ...``."""
    y = views[0]
    changes = y[:, :-1] - y[:, 1:]
    return np.column_stack([np.ones(len(y)), y[:, 1], changes[:, 1:], changes[:, 0]])


class LagProducts:
    """Products of one series for any lag and first row: those of all rows after ``head``, and ``head`` itself."""

    def __init__(self, products: Sequence[float] | None, head: Sequence[float], top: int):
        size = top + 3
        self.later = np.zeros((size, size)) if products is None else np.reshape(products, (size, size))
        self.head = np.asarray(head, dtype=float)

    def of(self, lag: int, start: int) -> np.ndarray:
        """Products over the rows from ``start`` on, with ``lag`` lagged changes."""
        columns = [*range(lag + 2), -1]
        found = self.later[np.ix_(columns, columns)]
        early = self.head[start - lag - 1:]
        if len(early) >= lag + 2:
            rows = regression_rows([sliding_window_view(early, lag + 2)[:, ::-1]])
            found = found + rows.T @ rows
        return found


def residual_squares(products: np.ndarray, lag: int) -> tuple[np.ndarray, float]:
    """Weights and sum of squared residuals of the regression with ``lag`` lagged changes."""
    inputs = range(lag + 2)
    weights = solve(products, inputs, -1)
    return weights, max(float(products[-1, -1] - weights @ products[:lag + 2, -1]), 0.0)


def choose_lag(products: np.ndarray, max_lag: int, m: int) -> int | None:
    """Lag with least ``m·ln(RSS/m) + 2·(p+2)`` over a common sample of ``m`` rows."""
    squares = [residual_squares(products, p)[1] for p in range(max_lag + 1)]
    if min(squares) <= 0:
        return None
    return int(np.argmin([m * math.log(rss / m) + 2 * (p + 2) for p, rss in enumerate(squares)]))


def dickey_fuller(found: LagProducts, n: int, max_lag: int) -> dict:
    """The test of a series of ``n`` values; empty where it is not defined."""
    m = n - 1 - max_lag
    p = choose_lag(found.of(max_lag, max_lag + 1), max_lag, m) if m > max_lag + 2 else None
    if p is None:
        return {}
    products, nobs = found.of(p, p + 1), n - 1 - p
    weights, rss = residual_squares(products, p)
    if rss <= 0:
        return {}
    variance = rss / (nobs - p - 2) * np.linalg.pinv(products[:p + 2, :p + 2])[1, 1]
    if not variance > 0:
        return {}
    tau = float(weights[1] / math.sqrt(variance))
    pvalue = mackinnon_pvalue(tau)
    crit_1, crit_5, crit_10 = mackinnon_crit(nobs)
    return {"adf_stat": tau, "adf_pvalue": pvalue, "adf_lag": p, "adf_nobs": nobs,
            "crit_1": crit_1, "crit_5": crit_5, "crit_10": crit_10, "stationary": pvalue <= 0.05}


def adf_test(series: DataFrame, keys: Sequence[str], value: str, pos_col: str = "pos",
             n_col: str = "n", block_size: int = 4096) -> DataFrame:
    """ADF test per key on ``value`` ordered by ``pos`` (contiguous 0 .. n−1).

    Returns ``keys..., n`` and the columns of :data:`ADF_SCHEMA`; NULL test
    fields for a constant or too-short series or one holding NULLs.
    """
    keys = list(keys)
    base = series.select(*keys, F.col(pos_col).alias("pos"), F.col(value).cast("double").alias("y"),
                         F.col(n_col).cast("bigint").alias("n"))
    per_key = base.groupBy(*keys).agg(
        F.first("n").alias("n"), F.count("y").alias("_non_null"), F.avg("y").alias("_mean"),
        (F.max("y") > F.min("y")).alias("_varies")).withColumn("max_lag", max_lag_col(F.col("n")))
    usable = per_key.where((F.col("max_lag") >= 0) & (F.col("_non_null") == F.col("n")) & F.col("_varies"))
    top = usable.agg(F.max("max_lag")).first()[0]
    if top is None:
        return per_key.select(*keys, "n", *[F.lit(None).cast(f.dataType).alias(f.name) for f in ADF_SCHEMA])
    # the test does not depend on the level of the series, and products of small numbers are more exact
    centred = base.drop("n").join(usable.select(*keys, "_mean"), keys).withColumn("y", F.col("y") - F.col("_mean"))
    products = cross_products(centred, keys, ["y"], top + 1, regression_rows, block_rows=block_size)
    head = centred.where(F.col("pos") <= top).groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "y"))), lambda s: s["y"]).alias("head"))
    known = usable.select(*keys, "n", "max_lag").join(head, keys).join(products, keys, "left")

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [dickey_fuller(LagProducts(p, h, top), n, m)
                     for p, h, n, m in zip(batch["products"], batch["head"], batch["n"], batch["max_lag"])]
            figures = pd.DataFrame(found, columns=ADF_SCHEMA.names, index=batch.index)
            yield batch[keys].join(figures.astype({"adf_lag": "Int32", "adf_nobs": "Int64", "stationary": "boolean"}))

    schema = T.StructType([series.schema[k] for k in keys] + ADF_SCHEMA.fields)
    return per_key.select(*keys, "n").join(known.mapInPandas(test, schema), keys, "left")
