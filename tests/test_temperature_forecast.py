import numpy as np
import pytest
from pyspark.sql import functions as F

from tsforge.plans import temperature, temperature_forecast
from tsforge.sources.tables import MODEL_MEASURES


def test_later_rows_do_not_shape_a_forecast(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(10, 3, (200, 6))  # made-up measures of one station

    def first_forecast(measures):
        rows = [(1, i, 200, *map(float, m)) for i, m in enumerate(measures)]
        names = ", ".join(f"{m} double" for m in MODEL_MEASURES)
        series = spark.createDataFrame(rows, f"station_id long, pos long, n long, {names}").withColumn(
            "dt", F.expr("add_months(date'1900-01-01', cast(pos as int))"))
        found = temperature_forecast.fold_forecasts(temperature_forecast.monthly_samples(series))
        return found.where("fold = 0 and pos = 50").first().predicted

    changed = values.copy()
    changed[50:] += 100
    assert first_forecast(values) == pytest.approx(first_forecast(changed), abs=1e-9)


def test_recursive_forecasts_equal_a_plain_loop(spark, sf0001):
    complete = temperature.complete_positioned(spark, sf0001)
    models = temperature_forecast.fit_per_group(temperature_forecast.monthly_samples(complete), ["station_id"])
    by_station = {r.station_id: r for r in models.collect()}
    got = {(r.station_id, r.step): r for r in temperature_forecast.temperature_recursive_forecast(spark, sf0001).collect()}
    want = 0
    for station, rows in complete.orderBy("pos").toPandas().groupby("station_id"):
        window = rows[MODEL_MEASURES].to_numpy()[-12:]
        for step in range(1, 13):
            value = by_station[station].intercept + window.ravel() @ by_station[station].weights
            window = np.vstack([window[1:], [value, *window[-1, 1:]]])
            row, want = got[station, step], want + 1
            assert row.predicted == pytest.approx(value, rel=1e-9)
            assert (row.dt.year - rows.dt.iloc[-1].year) * 12 + row.dt.month - rows.dt.iloc[-1].month == step
    assert want == len(got) > 0


def test_short_records_have_no_recursive_forecast(spark):
    names = ", ".join(f"{m} double" for m in MODEL_MEASURES)
    rows = [(1, i, 12, *[1.0] * 6) for i in range(12)]  # made-up measures of one station
    series = spark.createDataFrame(rows, f"station_id long, pos long, n long, {names}").withColumn("dt", F.lit("2000-01-01").cast("date"))
    models = temperature_forecast.fit_per_group(temperature_forecast.monthly_samples(series), ["station_id"])
    assert temperature_forecast.recursive_forecasts(series, models).count() == 0
