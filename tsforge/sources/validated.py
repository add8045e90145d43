"""Validated reads: explicit schema, NaN as NULL, and a quarantine for rows that
cannot be used. Every input row ends up in exactly one of the two outputs.

The tagged table is written once, partitioned by status, so the input is
scanned once; the valid part is read back with partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.functions.scalar import hour_key, hour_key_to_ts
from tsforge.session import checkpoint_root, source_tag
from tsforge.sources.tables import (
    INCIDENT_COLUMNS,
    TEMPERATURE_MEASURES,
    MODEL_MEASURES,
    nan_to_null,
    read_table,
)


def _reasons(*checks: tuple[object, str]):
    parts = [F.when(cond, F.lit(label)) for cond, label in checks]
    return F.concat_ws(";", *parts)


def split_valid(tagged: DataFrame, out_dir: str, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Write rows tagged with ``reason`` ('' when valid); return (valid, quarantine)."""
    status = F.when(F.col("reason") == "", "valid").otherwise("quarantine")
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    stored = spark.read.parquet(out_dir)
    valid = stored.where(F.col("status") == "valid").drop("status", "reason")
    quarantine = stored.where(F.col("status") == "quarantine").drop("status")
    return valid, quarantine


def tag_incidents(incidents: DataFrame, cities: DataFrame) -> DataFrame:
    """Feed rows with NaN as NULL, ``incident_hour``, and a ``reason`` ('' when usable)."""
    known = cities.select("city_id", F.lit(True).alias("_known")).distinct()
    hour_ts = hour_key_to_ts(hour_key("incident_date"))
    doubles = [c for c, t in incidents.dtypes if t == "double"]
    base = incidents.withColumns({c: nan_to_null(c) for c in doubles}).withColumn("incident_hour", hour_ts)
    joined = base.join(known, "city_id", "left")
    reason = _reasons((F.col("incident_hour").isNull(), "bad_incident_date"),
                      (F.col("_known").isNull(), "unknown_city"))
    return joined.withColumn("reason", reason).select(*INCIDENT_COLUMNS, "incident_hour", "reason")


def read_incidents_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable feed rows with ``incident_hour``; the rest go to the quarantine table."""
    tagged = tag_incidents(read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "cities"))
    valid, _ = split_valid(tagged, f"{checkpoint_root(spark)}/tsforge/incidents_validated/{source_tag(data_dir)}", spark)
    return valid.select(*INCIDENT_COLUMNS, "incident_hour")


def tag_temperatures(temps: DataFrame, stations: DataFrame) -> DataFrame:
    known = stations.select("station_id", F.lit(True).alias("_known")).distinct()
    base = temps.withColumns({m: nan_to_null(m) for m in TEMPERATURE_MEASURES})
    complete = F.lit(True)
    for m in MODEL_MEASURES:
        complete = complete & F.col(m).isNotNull()
    joined = base.join(known, "station_id", "left").withColumn("complete", complete)
    reason = _reasons((F.col("_known").isNull(), "unknown_station"),
                      (F.col("dt").isNull() | (F.dayofmonth("dt") != 1), "not_first_of_month"))
    return joined.withColumn("reason", reason).select("station_id", "dt", *TEMPERATURE_MEASURES,
                                                      "complete", "reason")


def read_temperature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly records of known stations on first-of-month dates, with a
    ``complete`` flag for the six model measures; the rest are quarantined."""
    tagged = tag_temperatures(read_table(spark, data_dir, "temperatures"),
                              read_table(spark, data_dir, "stations"))
    valid, _ = split_valid(tagged, f"{checkpoint_root(spark)}/tsforge/temperatures_validated/{source_tag(data_dir)}", spark)
    return valid.select("station_id", "dt", *TEMPERATURE_MEASURES, "complete")


# Usable feed rows: a real 'YYYY-MM-DD HH' hour and a known city; NaN as NULL.
VALID_INCIDENTS_SQL = """
SELECT incident_id, i.city_id, incident_date, magnitude_of_delay_desc, incident_category_desc,
  CASE WHEN isnan(length_in_meters) THEN NULL ELSE length_in_meters END AS length_in_meters,
  CASE WHEN isnan(delay_in_seconds) THEN NULL ELSE delay_in_seconds END AS delay_in_seconds,
  CASE WHEN isnan(i.latitude) THEN NULL ELSE i.latitude END AS latitude,
  CASE WHEN isnan(i.longitude) THEN NULL ELSE i.longitude END AS longitude,
  from_road, to_road, affected_roads, ingested_at,
  try_strptime(substr(incident_date, 1, 13), '%Y-%m-%d %H') AS incident_hour
FROM incidents i
WHERE regexp_matches(substr(incident_date, 1, 13), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}$')
  AND try_strptime(substr(incident_date, 1, 13), '%Y-%m-%d %H') IS NOT NULL
  AND i.city_id IN (SELECT city_id FROM cities)
"""

# Records of known stations on first-of-month dates, NaN as NULL, with completeness.
VALID_TEMPERATURES_SQL = f"""
SELECT station_id, dt,
  {", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in TEMPERATURE_MEASURES)},
  {" AND ".join(f"(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) IS NOT NULL" for m in MODEL_MEASURES)} AS complete
FROM temperatures
WHERE station_id IN (SELECT station_id FROM stations) AND day(dt) = 1
"""
