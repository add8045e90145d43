"""Incident feed -> hourly series per city, and the tables around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.functions.scalar import hour_key, hour_key_to_ts
from tsforge.operators.dedupe import dedupe_with_counts
from tsforge.operators.resample import hour_calendar, hourly_series, time_bounds
from tsforge.session import checkpoint_root, materialize, source_tag
from tsforge.sources.sinks import write_split
from tsforge.sources.tables import INCIDENT_COLUMNS, INCIDENT_MEASURES, read_incidents

SERIES_COLUMNS = ["city_id", "hour", "pos", "n_incidents", *INCIDENT_MEASURES, "role"]


def city_hourly_series(spark: SparkSession, data_dir: str, stored: bool = True) -> DataFrame:
    """Gap-free hourly series per city with zero fill, ``pos`` and ``role``
    (the last 50 hours of each city are 'test').

    With ``stored`` the series is computed once into checkpoint storage, so the
    jobs that read it in several branches shuffle the raw feed only once.
    """
    series = hourly_series(read_incidents(spark, data_dir), keys=["city_id"]).select(*SERIES_COLUMNS)
    return materialize(series) if stored else series


def city_train_series(spark: SparkSession, data_dir: str, test_hours: int = 50) -> DataFrame:
    """Train rows of each city's series, with ``n`` the number of train rows."""
    series = hourly_series(read_incidents(spark, data_dir), keys=["city_id"], test_hours=test_hours)
    return materialize(series.where(F.col("role") == "train")
                       .withColumn("n", F.col("n") - test_hours)
                       .select(*SERIES_COLUMNS, "n"))


def _write_and_reload(spark: SparkSession, series: DataFrame, name: str, data_dir: str,
                      sort_by: list[str]) -> DataFrame:
    out_dir = f"{checkpoint_root(spark)}/tsforge/{name}/{source_tag(data_dir)}"
    paths = write_split(series, out_dir, sort_by=sort_by)
    return spark.read.parquet(paths["train"]).unionByName(spark.read.parquet(paths["test"]))


def incident_hourly_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as a gap-free hourly series per city, split into a training
    table and a test table (each city's last 50 hours). Written under the
    checkpoint folder, replacing any earlier run; returns both tables."""
    series = city_hourly_series(spark, data_dir, stored=False)
    return _write_and_reload(spark, series, "incident_hourly_etl", data_dir, ["city_id", "pos"])


def feed_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cities together as one gap-free hourly series, last 50 hours as test."""
    series = hourly_series(read_incidents(spark, data_dir), keys=[])
    series = series.select(*[c for c in SERIES_COLUMNS if c != "city_id"])
    return _write_and_reload(spark, series, "feed_hourly_series", data_dir, ["pos"])


def hourly_calendar_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour from each city's first to last incident hour."""
    inc = read_incidents(spark, data_dir)
    hours = inc.select("city_id", hour_key_to_ts(hour_key("incident_date")).alias("hour_ts"))
    bounds = time_bounds(hours.where(F.col("hour_ts").isNotNull()), ["city_id"], "hour_ts")
    return hour_calendar(bounds, ["city_id"]).select("city_id", "hour", "hour_ts", "pos")


def hourly_series_null_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free hourly series per city; empty hours count 0 with NULL means."""
    series = hourly_series(read_incidents(spark, data_dir), keys=["city_id"],
                           measure_fill=None, test_hours=None)
    return series.select("city_id", "hour", "n_incidents", *INCIDENT_MEASURES)


def incident_exact_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of exact copies of the feed, with its number of copies."""
    return dedupe_with_counts(read_incidents(spark, data_dir).select(*INCIDENT_COLUMNS))


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_MEAN_SQL = ",\n    ".join(f"avg({_nan_free(m)}) AS {m}" for m in INCIDENT_MEASURES)

HOURLY_BUCKETS_SQL = f"""
  SELECT city_id, substr(incident_date, 1, 13) AS hour, count(*) AS n,
    {_MEAN_SQL}
  FROM (SELECT DISTINCT * FROM incidents) d
  GROUP BY 1, 2"""

# Gap-free hourly series per city, zero-filled, with position and train/test role.
HOURLY_SERIES_PER_CITY_SQL = f"""
WITH b AS ({HOURLY_BUCKETS_SQL}),
bounds AS (SELECT city_id, min(strptime(hour, '%Y-%m-%d %H')) AS f,
                  max(strptime(hour, '%Y-%m-%d %H')) AS l FROM b GROUP BY 1),
cal AS (SELECT city_id, f, l, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour_ts FROM bounds)
SELECT c.city_id, strftime(c.hour_ts, '%Y-%m-%d %H') AS hour,
  CAST(date_diff('hour', c.f, c.hour_ts) AS BIGINT) AS pos,
  CAST(coalesce(b.n, 0) AS BIGINT) AS n_incidents,
  {", ".join(f"coalesce(b.{m}, 0.0) AS {m}" for m in INCIDENT_MEASURES)},
  CASE WHEN date_diff('hour', c.hour_ts, c.l) < 50 THEN 'test' ELSE 'train' END AS role
FROM cal c LEFT JOIN b ON b.city_id = c.city_id AND b.hour = strftime(c.hour_ts, '%Y-%m-%d %H')
"""

# The same over all cities as one series.
HOURLY_SERIES_WHOLE_FEED_SQL = f"""
WITH b AS (
  SELECT substr(incident_date, 1, 13) AS hour, count(*) AS n,
    {_MEAN_SQL}
  FROM (SELECT DISTINCT * FROM incidents) d GROUP BY 1),
bounds AS (SELECT min(strptime(hour, '%Y-%m-%d %H')) AS f, max(strptime(hour, '%Y-%m-%d %H')) AS l FROM b),
cal AS (SELECT f, l, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour_ts FROM bounds)
SELECT strftime(c.hour_ts, '%Y-%m-%d %H') AS hour,
  CAST(date_diff('hour', c.f, c.hour_ts) AS BIGINT) AS pos,
  CAST(coalesce(b.n, 0) AS BIGINT) AS n_incidents,
  {", ".join(f"coalesce(b.{m}, 0.0) AS {m}" for m in INCIDENT_MEASURES)},
  CASE WHEN date_diff('hour', c.hour_ts, c.l) < 50 THEN 'test' ELSE 'train' END AS role
FROM cal c LEFT JOIN b ON b.hour = strftime(c.hour_ts, '%Y-%m-%d %H')
"""

# Calendar of every hour between each city's first and last incident hour.
HOURLY_CALENDAR_SQL = """
WITH bounds AS (SELECT city_id, min(strptime(substr(incident_date, 1, 13), '%Y-%m-%d %H')) AS f,
                       max(strptime(substr(incident_date, 1, 13), '%Y-%m-%d %H')) AS l
                FROM incidents GROUP BY 1),
cal AS (SELECT city_id, f, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour_ts FROM bounds)
SELECT city_id, strftime(hour_ts, '%Y-%m-%d %H') AS hour, hour_ts,
       CAST(date_diff('hour', f, hour_ts) AS BIGINT) AS pos
FROM cal
"""

# Gap-free hourly series per city with NULL means in empty hours.
HOURLY_SERIES_NULL_MEANS_SQL = f"""
WITH b AS ({HOURLY_BUCKETS_SQL}),
bounds AS (SELECT city_id, min(strptime(hour, '%Y-%m-%d %H')) AS f,
                  max(strptime(hour, '%Y-%m-%d %H')) AS l FROM b GROUP BY 1),
cal AS (SELECT city_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour_ts FROM bounds)
SELECT c.city_id, strftime(c.hour_ts, '%Y-%m-%d %H') AS hour,
  CAST(coalesce(b.n, 0) AS BIGINT) AS n_incidents,
  {", ".join(f"b.{m}" for m in INCIDENT_MEASURES)}
FROM cal c LEFT JOIN b ON b.city_id = c.city_id AND b.hour = strftime(c.hour_ts, '%Y-%m-%d %H')
"""

# Exact copies of the feed collapsed to one row with their count.
EXACT_COPIES_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM incidents GROUP BY ALL
"""


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours, incidents and their mean per city, weekday (1 is Monday) and hour of the day."""
    series = city_hourly_series(spark, data_dir, stored=False)
    day = F.weekday(F.substring("hour", 1, 10).cast("date")) + 1
    return (series.groupBy("city_id", day.alias("weekday"), F.substring("hour", 12, 2).cast("int").alias("hour_of_day"))
            .agg(F.count("*").alias("n_hours"), F.sum("n_incidents").alias("n_incidents"), F.avg("n_incidents").alias("mean_incidents")))
