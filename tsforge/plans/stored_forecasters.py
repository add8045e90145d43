"""Forecasters of hourly counts that are trained once, stored and found again by their settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.operators.forecasters import fit_forecasters, forecast_rows
from tsforge.plans.forecasting import model_id_expr
from tsforge.plans.hourly import city_hourly_series
from tsforge.session import materialize
from tsforge.sources.model_store import has_model, load_model, save_model, table_fingerprint
from tsforge.sources.tables import read_model_specs, table_path

#: Settings of the forecaster that all cities share, and of those that each city has for itself.
SHARED_SPEC, CITY_SPEC = 105, 101


def traffic_spec(spark: SparkSession, data_dir: str, spec_id: int):
    """Settings of a traffic forecaster with the name its models are stored under; an error if there are none."""
    specs = read_model_specs(spark, data_dir).where((F.col("domain") == "traffic") & (F.col("spec_id") == spec_id))
    spec = specs.withColumn("name", model_id_expr()).first()
    if spec is None:
        raise LookupError(f"there is no traffic forecaster with spec_id {spec_id}")
    return spec


def forecast_with_stored_model(spark: SparkSession, data_dir: str, spec_id: int) -> DataFrame:
    """Forecast each city's test hours with the model stored for a spec and the present incidents.

    Nothing is trained or refitted: weights and value ranges are the stored ones. An
    error if no model was trained with these settings, or only on an earlier state of the table.
    """
    spec = traffic_spec(spark, data_dir, spec_id)
    models = load_model(spark, spec.name, table_fingerprint(spark, table_path(data_dir, "incidents")))["forecasters"]
    tests = forecast_rows(city_hourly_series(spark, data_dir), models, ["city_id"], spec.features, spec.steps,
                          F.col("role") == "test", ["hour"])
    return tests.select("city_id", "hour", F.col("pos").alias("origin_pos"), "actual", "predicted", F.lit(spec_id).cast("long").alias("spec_id"))


def train_stored_model(spark: SparkSession, data_dir: str, spec_id: int) -> None:
    """Train one forecaster for all cities with the inputs of a spec and store it, unless it is stored already."""
    spec = traffic_spec(spark, data_dir, spec_id)
    fingerprint = table_fingerprint(spark, table_path(data_dir, "incidents"))
    if not has_model(spark, spec.name, fingerprint):
        train = city_hourly_series(spark, data_dir).where("role = 'train'")
        save_model(spark, spec.name, fingerprint, {
            "forecasters": fit_forecasters(train, ["city_id"], spec.features, spec.steps, shared=True)})


def traffic_saved_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the stored 60-hour forecaster, which only the first run on a state of the incidents trains."""
    train_stored_model(spark, data_dir, SHARED_SPEC)
    return forecast_with_stored_model(spark, data_dir, SHARED_SPEC)


def per_city_traffic_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forecaster for every city on its own hours and forecast the city's test hours with it.

    The models are stored with their value ranges under ``<settings>/by-city``. A
    city without a training hour that has enough earlier ones gives no rows.
    """
    spec = traffic_spec(spark, data_dir, CITY_SPEC)
    series = city_hourly_series(spark, data_dir)
    models = materialize(fit_forecasters(series.where("role = 'train'"), ["city_id"], spec.features, spec.steps).withColumn(
        "model_id", F.concat(F.lit(f"{spec.name}/city_"), "city_id")))
    save_model(spark, f"{spec.name}/by-city", table_fingerprint(spark, table_path(data_dir, "incidents")), {"forecasters": models})
    tests = forecast_rows(series, models.drop("model_id"), ["city_id"], spec.features, spec.steps, F.col("role") == "test", ["hour"])
    return tests.join(models.select("city_id", "model_id"), "city_id").select(
        "city_id", "hour", F.col("pos").alias("origin_pos"), "actual", "predicted", "model_id")
