"""Work on the lagged values of keyed series, and least squares from sums of their cross products.

A series is cut into blocks of consecutive positions, each with the last values
of the block before it, so one long series spreads over many tasks. Within a
block, lagged values are views of the series itself: no window is ever stored.

Least squares needs only the sums of the products of every two columns. These
add up over blocks, keys and stretches of time, so many models (of each key, of
all keys together, of each fold of a cross-validation, with fewer inputs) are solved from one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.session import ensure_importable

BLOCK_ROWS = 4096
#: ``views[i][r, j]`` is the i-th value ``j`` positions before row ``r``.
Views = list[np.ndarray]


def map_lagged(series: DataFrame, keys: Sequence[str], values: Sequence[str], lags: int,
               run: Callable[[pa.Table, Views], pa.Table], schema: T.StructType | str,
               carried: Sequence[str] = (), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Apply ``run`` to every block's rows that have ``lags`` earlier ones, and to their lagged ``values``.

    ``series`` needs ``pos``, which counts 0, 1, ... without gaps in each key.
    ``run`` also sees the ``carried`` columns. Blocks without such rows give an empty table to ``run``.
    """
    ensure_importable(series.sparkSession)
    size = max(block_rows, lags, 1)
    block = F.floor(F.col("pos") / size)
    homes = F.when(F.col("pos") % size >= size - lags, F.array(block, block + 1)).otherwise(F.array(block))
    rows = series.select(*keys, "pos", *carried, *(F.col(v).cast("double").alias(f"_v{i}") for i, v in enumerate(values)),
                         F.explode(homes).alias("_block"))

    def on_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        columns = [table[f"_v{i}"].to_numpy() for i in range(len(values))]
        if len(table) <= lags:
            return run(table.slice(0, 0), [np.zeros((0, lags + 1)) for _ in columns])
        return run(table.slice(lags), [sliding_window_view(c, lags + 1)[:, ::-1] for c in columns])

    return rows.groupBy(*keys, "_block").applyInArrow(on_block, schema)


def side_by_side(views: Views) -> np.ndarray:
    """A one, and then each value with its lags, the newest first."""
    return np.column_stack([np.ones(len(views[0])), *views])


def sum_vectors(rows: DataFrame, keys: Sequence[str], column: str, *others) -> DataFrame:
    """The sum of an array column per key, added up by partial aggregation, with other aggregates."""
    summed = rows.groupBy(*keys).agg(Summarizer.sum(array_to_vector(column)).alias(column), *others)
    return summed.withColumn(column, vector_to_array(column))


def cross_products(series: DataFrame, keys: Sequence[str], values: Sequence[str], lags: int,
                   design: Callable[[Views], np.ndarray] = side_by_side, part: str | None = None,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(keys..., [part], rows, products)``: the sum of ``z zᵀ`` over all rows with ``lags`` earlier ones.

    ``design`` makes the vectors ``z`` from the lagged values; ``products`` is the matrix
    row by row. With ``part``, a whole-number column, each of its values has sums of its own.
    """
    names = [*keys, "_part"]

    def run(rows: pa.Table, views: Views) -> pa.Table:
        z, parts = design(views), rows["_part"].to_numpy()
        found = np.unique(parts)
        sums = [(z[parts == p].T @ z[parts == p]).ravel() for p in found]
        at = pa.array(np.zeros(len(found), dtype=np.int64))
        return pa.table({**{k: rows[k].take(at) for k in keys}, "_part": found, "rows": [int((parts == p).sum()) for p in found],
                         "products": pa.array(sums, pa.list_(pa.float64()))},
                        schema=pa.schema([*(rows.schema.field(k) for k in keys), ("_part", pa.int64()), ("rows", pa.int64()),
                                          ("products", pa.list_(pa.float64()))]))

    schema = T.StructType([series.schema[k] for k in keys] + [
        T.StructField("_part", T.LongType()), T.StructField("rows", T.LongType()), T.StructField("products", T.ArrayType(T.DoubleType()))])
    numbered = series.withColumn("_part", F.col(part).cast("long") if part else F.lit(0).cast("long"))
    blocks = map_lagged(numbered, keys, values, lags, run, schema, ["_part"], block_rows)
    total = sum_vectors(blocks, names, "products", F.sum("rows").alias("rows"))
    return total.select(*keys, *([F.col("_part").alias(part)] if part else []), "rows", "products")


def rescaled(products: np.ndarray, low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Products of the columns ``(z - low) / span``, from those of ``z``, whose first column is one."""
    moved = products - np.outer(low, products[0]) - np.outer(products[:, 0], low) + np.outer(low, low) * products[0, 0]
    return moved / np.outer(span, span)


def solve(products: np.ndarray, inputs: Sequence[int], target: int) -> np.ndarray:
    """Least-squares weights of the columns ``inputs`` for the column ``target``; the shortest ones if many fit."""
    inputs = list(inputs)
    return np.linalg.lstsq(products[np.ix_(inputs, inputs)], products[inputs, target], rcond=None)[0]
