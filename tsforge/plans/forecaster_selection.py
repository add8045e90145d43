"""Chooses the inputs of the hourly count forecaster by cross-validation in time order.

One pass over the training hours sums the cross products of lagged values per
city and stretch of time. Every fold, window length and set of inputs is
solved from these sums; a second pass scores them on the hours after each fold.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.operators.forecasters import forecast, forecast_rows, lag_weights, scaled_products, value_ranges
from tsforge.operators.lagged import Views, cross_products, map_lagged, sum_vectors
from tsforge.plans.hourly import city_hourly_series
from tsforge.plans.traffic_forecast import errors_per_city_and_overall
from tsforge.session import checkpoint_root, materialize

VALUES = ["n_incidents", "length_in_meters"]
LAGS, FOLDS = 80, 3
#: Hours before the forecast hour that a candidate sees, and how many of the values.
CANDIDATES = {"count_60": (60, 1), "count_80": (80, 1), "count_length_60": (60, 2), "count_length_80": (80, 2)}
LAST_VALUE = "last_value"


def with_fold_parts(train: DataFrame) -> DataFrame:
    """Add ``part``: 0 before the first fold's test hours, and j + 1 in those of fold j.

    The last three quarters of each city's hours are tested, a quarter in each fold.
    """
    size = F.floor(F.col("n") / (FOLDS + 1))
    tested = sum((F.col("pos") >= F.col("n") - size * (FOLDS - j)).cast("int") for j in range(FOLDS))
    return train.withColumn("part", tested)


def fold_models(train: DataFrame) -> tuple[dict[int, dict[str, np.ndarray]], DataFrame]:
    """Weights of every candidate, and each city's value ranges, from the parts up to each one."""
    through = F.explode(F.sequence("part", F.lit(FOLDS))).alias("through")
    parts = value_ranges(train, ["city_id", "part"], VALUES)
    ranges = materialize(parts.select("city_id", "n", "low", "high", through).groupBy("city_id", "through").agg(
        F.sum("n").alias("n"), *(F.array(*(f(F.col(c)[v]) for v in range(len(VALUES)))).alias(c) for c, f in (("low", F.min), ("high", F.max)))))
    sums = cross_products(train, ["city_id"], VALUES, LAGS, part="part")
    scaled = sums.select("city_id", "products", through).join(ranges, ["city_id", "through"]).withColumn(
        "products", scaled_products("products", "low", "high"))
    return {row.through: {name: lag_weights(np.array(row.products), LAGS, *inputs) for name, inputs in CANDIDATES.items()}
            for row in sum_vectors(scaled, ["through"], "products").toLocalIterator()}, ranges


def fold_errors(train: DataFrame, models: dict[int, dict[str, np.ndarray]], ranges: DataFrame) -> DataFrame:
    """``(candidate, fold, n, squares)``: tested hours and squared errors of every candidate in each fold."""
    rows = train.withColumn("through", F.col("part") - 1).join(ranges.drop("n"), ["city_id", "through"], "left")

    def run(rows: pa.Table, views: Views) -> pa.Table:
        through, found = rows["through"].to_numpy(), []
        for fold in set(through.tolist()) & set(models):
            at = np.flatnonzero(through == fold)
            own = [v[at] for v in views]
            low, high = (np.array(rows[c][int(at[0])].as_py()) for c in ("low", "high"))
            forecasts = {name: forecast(own, low[:CANDIDATES[name][1]], high[:CANDIDATES[name][1]], w) for name, w in models[fold].items()}
            for name, predicted in {**forecasts, LAST_VALUE: own[0][:, 1]}.items():
                found.append((name, fold, len(at), float(((predicted - own[0][:, 0]) ** 2).sum())))
        names = ("candidate", "fold", "n", "squares")
        kinds = (pa.string(), pa.int32(), pa.int64(), pa.float64())
        return pa.table([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], names=names)

    errors = map_lagged(rows, ["city_id"], VALUES, LAGS, run, "candidate string, fold int, n long, squares double",
                        ["through", "low", "high"])
    return errors.groupBy("candidate", "fold").agg(F.sum("n").alias("n"), F.sum("squares").alias("squares"))


def rank_candidates(errors: DataFrame) -> DataFrame:
    """Tested hours and mean error over the folds of each candidate, the best one first in rank."""
    scores = errors.groupBy("candidate").agg(F.sum("n").alias("n_scored"), F.avg(F.sqrt(F.col("squares") / F.col("n"))).alias("cv_rmse"))
    return scores.withColumn("rank_no", F.row_number().over(Window.orderBy("cv_rmse", "candidate")))


def select_forecaster(series: DataFrame, folder: str) -> DataFrame:
    """Rank the candidates on the train hours of ``series``, refit the best linear one and score it on the test hours.

    ``folder`` receives the refitted model, its forecasts and their errors. All candidates are
    trained and tested on the same hours, those with 80 earlier ones; without such hours there are no rows.
    """
    sizes = series.groupBy("city_id").agg(F.count_if(F.col("role") == "train").alias("n"))
    train = with_fold_parts(series.where("role = 'train'").join(sizes, "city_id"))
    models, ranges = fold_models(train)
    ranking = materialize(rank_candidates(fold_errors(train, models, ranges)))
    best = ranking.where(F.col("candidate") != LAST_VALUE).orderBy("rank_no").first()
    if best:
        steps, count = CANDIDATES[best.candidate]
        own = ranges.where(F.col("through") == FOLDS).select(
            "city_id", "n", *(F.slice(c, 1, count).alias(c) for c in ("low", "high")),
            F.lit(models[FOLDS][best.candidate].tolist()).alias("weights"))
        own.withColumn("candidate", F.lit(best.candidate)).write.parquet(f"{folder}/model")
        tests = forecast_rows(series, own, ["city_id"], VALUES[:count], steps, F.col("role") == "test", ["hour"])
        tests.write.parquet(f"{folder}/forecasts")
        errors_per_city_and_overall(series.sparkSession.read.parquet(f"{folder}/forecasts")).write.parquet(f"{folder}/errors")
    return ranking


def traffic_forecaster_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error and rank of each candidate; the best one's test forecasts are stored in a folder of the run's own."""
    return select_forecaster(city_hourly_series(spark, data_dir), f"{checkpoint_root(spark)}/tsforge/forecaster-selection/{uuid.uuid4().hex}")
