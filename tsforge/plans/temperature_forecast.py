"""A regression forecaster of the next month's mean temperature for every station."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.operators.forecast import error_metrics
from tsforge.operators.splits import expanding_folds
from tsforge.operators.windows import sliding_windows
from tsforge.plans.forecasting import BACKTEST_START, HORIZON
from tsforge.plans.samples import TARGET, TEMPERATURE_STEPS
from tsforge.plans.temperature import complete_positioned
from tsforge.session import checkpoint_root, ensure_importable, materialize
from tsforge.sources.model_store import has_model, load_model, save_model, table_fingerprint
from tsforge.sources.tables import MODEL_MEASURES, table_path

#: Name under which the stations' models are stored.
STATION_MODELS = "temperature-regression/station"
#: Penalty on the squared weights of standardised inputs.
RIDGE = 10.0


def ridge_weights(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Intercept and weights of a ridge regression on standardised inputs, for inputs as given."""
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = 1.0
    z = (x - mean) / spread
    weights = np.linalg.solve(z.T @ z + penalty * np.eye(z.shape[1]), z.T @ (y - y.mean())) / spread
    return float(y.mean() - mean @ weights), weights


def fit_per_group(samples: DataFrame, keys: Sequence[str], penalty: float = RIDGE) -> DataFrame:
    """One linear model ``(keys..., intercept, weights)`` per group of ``samples(keys..., pos, x, actual)``.

    A group is one station's months, so it fits a task at any number of stations.
    """
    ensure_importable(samples.sparkSession)
    keys = list(keys)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        intercept, weights = ridge_weights(np.stack(rows["x"]), rows["actual"].to_numpy(), penalty)
        return rows[keys].head(1).assign(intercept=intercept, weights=[weights])

    schema = T.StructType([samples.schema[k] for k in keys]
                          + [T.StructField("intercept", T.DoubleType()), T.StructField("weights", T.ArrayType(T.DoubleType()))])
    return samples.select(*keys, "pos", "x", "actual").groupBy(*keys).applyInPandas(fit, schema)


def predict(samples: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``samples`` that have a model, with its ``predicted`` value."""
    product = F.aggregate(F.zip_with("x", "weights", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    return samples.join(models, list(keys)).withColumn("predicted", F.col("intercept") + product).drop("intercept", "weights")


def monthly_samples(complete_pos: DataFrame) -> DataFrame:
    """The measures of the 12 rows before each row, as one array, with the row's mean temperature."""
    windows = sliding_windows(complete_pos, ["station_id"], MODEL_MEASURES, TEMPERATURE_STEPS)
    return windows.select("station_id", "dt", "pos", "n", F.flatten("x").alias("x"), F.col(TARGET).alias("actual"))


def fold_forecasts(samples: DataFrame) -> DataFrame:
    """One-month forecasts of every fold's test rows by a model of the fold's train rows."""
    folds, keys = expanding_folds(samples), ["station_id", "fold"]
    models = fit_per_group(folds.where("role = 'train'"), keys)
    return predict(folds.where("role = 'test'"), models, keys).select(*keys, "pos", "dt", "actual", "predicted")


def station_models(spark: SparkSession, data_dir: str, samples: DataFrame) -> DataFrame:
    """The model of each station over all its months, stored once for each state of the temperatures."""
    fingerprint = table_fingerprint(spark, table_path(data_dir, "temperatures"))
    if not has_model(spark, STATION_MODELS, fingerprint):
        save_model(spark, STATION_MODELS, fingerprint, {"weights": fit_per_group(samples, ["station_id"])})
    return load_model(spark, STATION_MODELS, fingerprint)["weights"]


def recursive_forecasts(complete_pos: DataFrame, models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each station's next months one after the other, each from the forecasts before it.

    The window of the last 12 months moves on by one row a step. The new row
    has the forecast as its mean temperature and repeats the last actual row in
    the other measures. Returns ``(station_id, step, dt, predicted)`` for stations with a model.
    """
    width = len(MODEL_MEASURES)
    size = TEMPERATURE_STEPS * width
    tail = complete_pos.where(F.col("pos") >= F.col("n") - TEMPERATURE_STEPS).groupBy("station_id").agg(
        F.max("dt").alias("last"), F.array_sort(F.collect_list(F.struct("pos", F.array(*MODEL_MEASURES).alias("m")))).alias("rows"))
    start = tail.join(models, "station_id").withColumn("x", F.flatten(F.transform("rows", lambda r: r["m"])))

    def longer(x, _):
        products = F.zip_with(F.slice(x, -size, size), F.col("weights"), lambda a, b: a * b)
        return F.concat(x, F.array(F.aggregate(products, F.col("intercept"), lambda total, v: total + v)), F.slice(x, 1 - width, width - 1))

    steps = F.sequence(F.lit(1), F.lit(horizon))
    grown = start.select("station_id", "last", F.explode(steps).alias("step"), F.aggregate(steps, F.col("x"), longer).alias("x"))
    return grown.select("station_id", "step", F.add_months("last", F.col("step")).alias("dt"),
                        F.element_at("x", size + (F.col("step") - 1) * width + 1).alias("predicted"))


def temperature_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperatures of the 12 months after each station's last record, by its stored regression."""
    complete = complete_positioned(spark, data_dir)
    return recursive_forecasts(complete, station_models(spark, data_dir, monthly_samples(complete)))


def temperature_regression_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each station's regression on three expanding folds, then refit it on all its months.

    Returns the forecasts of the test rows. A folder of this run's own keeps the
    errors per station and fold and the refitted models' forecasts of the
    late months; the models go to the model store. A fold without train samples gives no rows.
    """
    folder = f"{checkpoint_root(spark)}/tsforge/temperature-regression/{uuid.uuid4().hex}"
    samples = materialize(monthly_samples(complete_positioned(spark, data_dir)))
    forecasts = materialize(fold_forecasts(samples))
    error_metrics(forecasts, ["station_id", "fold"]).write.parquet(f"{folder}/errors")
    late = predict(samples.where(F.col("pos") >= BACKTEST_START), station_models(spark, data_dir, samples), ["station_id"])
    late.select("station_id", "pos", "dt", "actual", "predicted").write.parquet(f"{folder}/backtest")
    return forecasts
