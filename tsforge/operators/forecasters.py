"""Linear forecasters of a series' next value from its scaled last values.

Values are scaled by the range they had in the training rows. All models are
solved from the cross products of lagged values, so training reads a series
once however many models share it, and no task holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.operators.lagged import Views, cross_products, map_lagged, rescaled, solve, sum_vectors


def value_ranges(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``(keys..., n, low, high)``: number of rows, and least and greatest of each value."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*(F.min(v).cast("double") for v in values)).alias("low"),
                                   F.array(*(F.max(v).cast("double") for v in values)).alias("high"))


def _spans(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.where(high > low, high - low, 1.0)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def scaled_products(products: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
    """Cross products of lagged values after each value is scaled to 0 .. 1 by its range."""
    found = []
    for matrix, least, most in zip(products, low, high):
        size = int(len(matrix) ** 0.5)
        each = (size - 1) // len(least)
        found.append(rescaled(matrix.reshape(size, size), np.append(0, np.repeat(least, each)),
                              np.append(1, np.repeat(_spans(least, most), each))).ravel())
    return pd.Series(found)


def lag_weights(products: np.ndarray, lags: int, steps: int, n_values: int) -> np.ndarray:
    """Intercept and weights that forecast the first value from ``steps`` rows of the first ``n_values`` values.

    The weights run from the oldest row to the newest, one for each value in it.
    """
    size = int(len(products) ** 0.5)
    inputs = [1 + v * (lags + 1) + j for j in range(steps, 0, -1) for v in range(n_values)]
    return solve(products.reshape(size, size), [0, *inputs], 1)


def fit_forecasters(train: DataFrame, keys: Sequence[str], values: Sequence[str], steps: int, shared: bool = False) -> DataFrame:
    """``(keys..., n, low, high, weights)``: a model for every key, or the same one for all if ``shared``.

    ``train`` needs ``pos`` from 0 without gaps. The first of ``values`` is the
    one to forecast, all are inputs. Keys with no row that has ``steps`` earlier ones get no
    model of their own.
    """
    keys, count = list(keys), len(values)
    ranges = value_ranges(train, keys, values)
    sums = cross_products(train, keys, values, steps).join(ranges, keys).withColumn(
        "products", scaled_products("products", "low", "high"))
    solved = F.pandas_udf(lambda s: s.map(lambda p: lag_weights(p, steps, steps, count)), "array<double>")
    if not shared:
        return sums.select(*keys, "n", "low", "high", solved("products").alias("weights"))
    total = sum_vectors(sums, [], "products").first()["products"]
    if not total:
        return ranges.where("false").withColumn("weights", F.array().cast("array<double>"))
    return ranges.withColumn("weights", F.lit(lag_weights(np.array(total), steps, steps, count).tolist()))


def forecast(views: Views, low: np.ndarray, high: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Forecasts of the first value, not below its range, from the lagged values before each row."""
    span = _spans(low, high)
    count = len(low)
    steps = (len(weights) - 1) // count
    x = np.stack([(views[v][:, steps:0:-1] - low[v]) / span[v] for v in range(count)], axis=2).reshape(len(views[0]), -1)
    return low[0] + span[0] * np.maximum(weights[0] + x @ weights[1:], 0)


def forecast_rows(series: DataFrame, models: DataFrame, keys: Sequence[str], values: Sequence[str], steps: int,
                  asked: Column, carried: Sequence[str]) -> DataFrame:
    """One-step forecasts of the ``asked`` rows behind the training rows, from the actual values before them.

    Returns keys, ``pos``, ``carried``, ``actual`` and ``predicted``. Rows with fewer than ``steps``
    earlier ones, or of a key without a model, are left out.
    """
    keys = list(keys)
    recent = series.join(models, keys).where(F.col("pos") >= F.col("n") - steps).withColumn("_asked", asked)

    def run(rows: pa.Table, views: Views) -> pa.Table:
        known = [np.array(rows[c][0].as_py()) for c in ("low", "high", "weights")] if len(rows) else None
        found = forecast(views, *known) if known else np.zeros(0)
        out = rows.select([*keys, "pos", *carried]).append_column("actual", pa.array(views[0][:, 0]))
        return out.append_column("predicted", pa.array(found)).filter(rows["_asked"])

    schema = T.StructType([series.schema[c] for c in (*keys, "pos", *carried)]
                          + [T.StructField(c, T.DoubleType()) for c in ("actual", "predicted")])
    return map_lagged(recent, keys, values, steps, run, schema, [*carried, "low", "high", "weights", "_asked"])
