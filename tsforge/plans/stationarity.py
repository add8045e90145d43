"""Stationarity checks and histograms of each city's hourly training series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.functions.scalar import log2_offset
from tsforge.operators.profile import histogram, long_measures
from tsforge.operators.series import split_half_stats as half_stats
from tsforge.operators.stationarity import adf_test
from tsforge.plans.hourly import HOURLY_SERIES_PER_CITY_SQL, city_train_series
from tsforge.sources.tables import INCIDENT_MEASURES

HISTOGRAM_MEASURES = ["n_incidents", *INCIDENT_MEASURES]


def hourly_measure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of every hourly training measure per city."""
    long = long_measures(city_train_series(spark, data_dir).withColumn(
        "n_incidents", F.col("n_incidents").cast("double")), ["city_id"], HISTOGRAM_MEASURES)
    return histogram(long, ["city_id", "measure"]).select("city_id", "measure", "bin", "bin_lo", "bin_hi", "n")


def split_half_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population variance of both halves of each city's training counts."""
    return half_stats(city_train_series(spark, data_dir), ["city_id"], "n_incidents")


def adf_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dickey-Fuller test with AIC lag choice on each city's training counts."""
    return adf_test(city_train_series(spark, data_dir), ["city_id"], "n_incidents")


def adf_log_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same test on log2(count + 1)."""
    series = city_train_series(spark, data_dir).withColumn("y", log2_offset("n_incidents", 1.0))
    return adf_test(series, ["city_id"], "y")


def hourly_stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-half figures and both Dickey-Fuller tests per city."""
    series = city_train_series(spark, data_dir).withColumn("y", log2_offset("n_incidents", 1.0))
    halves = half_stats(series, ["city_id"], "n_incidents").drop("cut")
    plain = adf_test(series, ["city_id"], "n_incidents").drop("n")
    logged = adf_test(series, ["city_id"], "y").select(
        "city_id", F.col("adf_stat").alias("log_adf_stat"), F.col("adf_pvalue").alias("log_adf_pvalue"),
        F.col("stationary").alias("log_stationary"))
    return (halves.join(plain, "city_id", "left").join(logged, "city_id", "left")
            .select("city_id", "n", "mean_1", "var_1", "mean_2", "var_2", "adf_stat", "adf_pvalue", "adf_lag",
                    "adf_nobs", "crit_1", "crit_5", "crit_10", "stationary", "log_adf_stat", "log_adf_pvalue",
                    "log_stationary"))


_TRAIN = f"(SELECT * FROM ({HOURLY_SERIES_PER_CITY_SQL}) WHERE role = 'train')"

# Ten-bin histograms of each training measure per city.
HISTOGRAM_SQL = f"""
WITH l AS ({" UNION ALL ".join(f"SELECT city_id, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM {_TRAIN}" for m in HISTOGRAM_MEASURES)}),
r AS (SELECT city_id, measure,
        CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
        CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM l GROUP BY 1, 2),
b AS (SELECT r.*, (hi - lo) / 10 AS w, CAST(bin AS INTEGER) AS bin FROM r, range(10) t(bin)),
c AS (SELECT l.city_id, l.measure, CAST(least(floor((l.value - r.lo) / ((r.hi - r.lo) / 10)), 9) AS INTEGER) AS bin,
             count(*) AS n
      FROM l JOIN r ON l.city_id = r.city_id AND l.measure = r.measure GROUP BY 1, 2, 3)
SELECT b.city_id, b.measure, b.bin, b.lo + b.bin * b.w AS bin_lo, b.lo + (b.bin + 1) * b.w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM b LEFT JOIN c ON b.city_id = c.city_id AND b.measure = c.measure AND b.bin = c.bin
"""

# Mean and population variance of the two halves of each city's training counts.
SPLIT_HALF_SQL = f"""
WITH t AS (SELECT city_id, pos, n_incidents, count(*) OVER (PARTITION BY city_id) AS n FROM {_TRAIN}),
c AS (SELECT *, CAST(round_even(n / 2.0, 0) AS BIGINT) AS cut FROM t)
SELECT city_id, CAST(any_value(n) AS BIGINT) AS n, any_value(cut) AS cut,
  avg(CASE WHEN pos < cut THEN n_incidents END) AS mean_1, var_pop(CASE WHEN pos < cut THEN n_incidents END) AS var_1,
  avg(CASE WHEN pos >= cut THEN n_incidents END) AS mean_2, var_pop(CASE WHEN pos >= cut THEN n_incidents END) AS var_2
FROM c GROUP BY 1
"""
