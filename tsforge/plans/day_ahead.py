"""Forecasts of every city's hourly incidents a whole day ahead.

An hour is forecast from the same hour of earlier weeks, the same hour of
the last days, and the city's level, all at least 24 hours old, so every hour
of a day is known how to forecast when the day begins. The weights of the three are
least squares over all cities' hours of earlier days. They are solved anew for each
day from running sums, so a forecast of the past is as blind as one of the future.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.functions.scalar import hour_key_to_ts
from tsforge.plans.hourly import city_hourly_series
from tsforge.session import materialize
from tsforge.sources.model_store import save_model, table_fingerprint
from tsforge.sources.tables import table_path

DAY, WEEK = 24, 168
#: Days that are forecast as proof, and earlier weeks and days that are averaged.
PROOF_DAYS, WEEKS, DAYS = 28, 8, 7
INPUTS = ["one", "same_weekday", "same_hour", "level"]
#: Weights before any training, and how many hours of training they are worth.
START, START_HOURS = np.array([0.0, 0.4, 0.3, 0.3]), 100.0
MODEL_NAME = "traffic-day-ahead"


def with_coming_day(series: DataFrame) -> DataFrame:
    """``(city_id, pos, hour, actual)`` of each city's hours and the 24 behind them, and ``n``, the number of the former."""
    last = series.groupBy("city_id").agg(F.max(F.struct("pos", "hour")).alias("last"))
    n = (F.col("last.pos") + 1).alias("n")
    ahead = last.select("city_id", n, "last", F.explode(F.sequence(F.lit(1), F.lit(DAY))).alias("h")).select(
        "city_id", (F.col("last.pos") + F.col("h")).alias("pos"),
        F.substring((hour_key_to_ts("last.hour") + F.make_dt_interval(hours="h")).cast("string"), 1, 13).alias("hour"),
        F.lit(None).cast("long").alias("actual"), "n")
    known = series.select("city_id", "pos", "hour", F.col("n_incidents").alias("actual")).join(last.select("city_id", n), "city_id")
    return known.unionByName(ahead)


def with_inputs(hours: DataFrame) -> DataFrame:
    """Add the inputs of the forecast and ``last_week``, the count 168 hours before.

    Means leave out hours before the city's first one.
    """
    weekly = Window.partitionBy("city_id", F.col("pos") % WEEK).orderBy("pos")
    daily = Window.partitionBy("city_id", F.col("pos") % DAY).orderBy("pos")
    recent = Window.partitionBy("city_id").orderBy("pos").rangeBetween(-WEEK - DAY + 1, -DAY)
    means = {"same_weekday": weekly.rowsBetween(-WEEKS, -1), "same_hour": daily.rowsBetween(-DAYS, -1), "level": recent}
    return hours.where("pos >= 0").select(
        "*", F.lag("actual").over(weekly).alias("last_week"), F.lit(1.0).alias("one"),
        *(F.avg("actual").over(w).alias(name) for name, w in means.items()))


def weights_by_day(hours: DataFrame, days: list[str]) -> dict[str, list[float]]:
    """Weights of the inputs for each of ``days``, from all hours of the days before it."""
    # sums of decimals don't depend on the order in which tasks add them
    columns = [F.round(c, 3).cast("decimal(15,3)") for c in (*INPUTS, "actual")]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    daily = (hours.where(f"actual is not null and pos >= {WEEK}").groupBy(F.substring("hour", 1, 10).alias("day"))
             .agg(F.array(*(F.sum(columns[i] * columns[j]).cast("double") for i, j in pairs)).alias("products")).orderBy("day"))
    found, total, waiting = {}, np.zeros(len(pairs)), sorted(days)

    def solve() -> list[float]:
        products = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, total):
            products[i, j] = products[j, i] = value
        start = START_HOURS * np.eye(len(INPUTS))
        return np.linalg.solve(products[:-1, :-1] + start, products[:-1, -1] + start @ START).tolist()

    for row in daily.toLocalIterator():  # one row for each calendar day
        while waiting and waiting[0] <= row.day:
            found[waiting.pop(0)] = solve()
        total = total + np.array(row.products)
    return found | {day: solve() for day in waiting}


def day_ahead_forecasts(series: DataFrame) -> DataFrame:
    """Forecasts from the start of each city's last 28 full days, and from the end of its hours.

    ``series`` has ``city_id``, ``hour``, ``n_incidents`` and ``pos``, from 0 without gaps. Returns ``city_id``,
    ``origin``, ``step`` (1 to 24), ``hour``, ``actual``, ``last_week``, ``predicted`` and the
    ``weights`` used. Origins with less than a week before them are left out.
    """
    spark = series.sparkSession
    hours = materialize(with_inputs(with_coming_day(series)))
    of_day = F.substring("hour", 12, 2).cast("int")
    full_end = F.col("n") - F.pmod(of_day - F.col("pos") + F.col("n"), F.lit(DAY))
    start = F.when(F.col("pos") >= F.col("n"), F.col("n")).when(
        (F.col("pos") < full_end) & (F.col("pos") >= full_end - PROOF_DAYS * DAY), F.col("pos") - of_day)
    step = (F.col("pos") - F.col("start") + 1).cast("int")
    origin = F.substring((hour_key_to_ts("hour") - F.make_dt_interval(hours=step - 1)).cast("string"), 1, 13)
    asked = hours.withColumn("start", start).where(F.col("start") >= WEEK).withColumns({"step": step, "origin": origin})
    day = F.substring("origin", 1, 10)
    found = weights_by_day(hours, [r.day for r in asked.select(day.alias("day")).distinct().toLocalIterator()])
    weights = spark.createDataFrame(list(found.items()), "day string, weights array<double>")
    predicted = sum(F.col("weights")[i] * F.col(c) for i, c in enumerate(INPUTS))
    return asked.withColumn("day", day).join(F.broadcast(weights), "day").select(
        "city_id", "origin", "step", "hour", "actual", "last_week", F.greatest(predicted, F.lit(0.0)).alias("predicted"), "weights")


def errors_by_step(forecasts: DataFrame) -> DataFrame:
    """Root mean squared and mean absolute error per step, of the forecasts and of last week's counts."""
    off = {name: F.col(name) - F.col("actual") for name in ("predicted", "last_week")}
    return forecasts.where("actual is not null").groupBy("step").agg(
        F.count("*").alias("n"), *(F.sqrt(F.avg(e * e)).alias(f"rmse_{name}") for name, e in off.items()),
        *(F.avg(F.abs(e)).alias(f"mae_{name}") for name, e in off.items()))


def traffic_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city's incidents in the coming 24 hours, and as proof in each of its last 28 full days.

    The weights for the coming hours are stored as a model, together with the errors per step.
    """
    forecasts = materialize(day_ahead_forecasts(city_hourly_series(spark, data_dir)))
    coming = forecasts.where("actual is null").select("city_id", "origin", "weights").distinct()
    save_model(spark, MODEL_NAME, table_fingerprint(spark, table_path(data_dir, "incidents")),
               {"weights": coming, "errors": errors_by_step(forecasts)})
    return forecasts.drop("weights")
