"""Where and when a city's incidents pile up: hot spots on the map and hours of disruption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.functions.scalar import hour_key, hour_key_to_ts
from tsforge.operators.resample import bucket_agg, fill_gaps, hour_calendar, time_bounds
from tsforge.plans.profiling import backfill_roads, distinct_incidents, named_roads
from tsforge.session import materialize

#: Cells per degree of latitude and longitude; one is about 500 m wide.
CELLS_PER_DEGREE = 200


def score_hot_spots(cells: DataFrame) -> DataFrame:
    """Add ``z_score``, the Getis-Ord statistic of each cell with its eight neighbours, to counts per city and cell.

    ``cells`` has ``city_id``, ``cell_row``, ``cell_col`` and ``n_incidents``, once per cell. The score is null
    where a city's cells all have equal counts, or all lie in the neighbourhood.
    """
    n = F.col("n_incidents")
    cities = cells.groupBy("city_id").agg(
        F.count("*").alias("cells"), F.avg(n).alias("mean"), F.stddev_pop(n).alias("spread"), (F.min(n) < F.max(n)).alias("varied"))
    # every cell tells its count to all nine places around it; places that are no cells fall away
    steps = F.array(*(F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r in (-1, 0, 1) for c in (-1, 0, 1)))
    told = cells.withColumn("step", F.explode(steps)).select(
        "city_id", (F.col("cell_row") + F.col("step.r")).alias("cell_row"), (F.col("cell_col") + F.col("step.c")).alias("cell_col"),
        "n_incidents", F.when((F.col("step.r") == 0) & (F.col("step.c") == 0), n).alias("own"))
    around = told.groupBy("city_id", "cell_row", "cell_col").agg(
        F.max("own").alias("n_incidents"), F.count("*").alias("k"), F.sum(n).alias("s")).where("n_incidents is not null")
    scored = F.when(F.col("varied") & (F.col("k") < F.col("cells")), F.round(F.expr(
        "(s - k * mean) / (spread * sqrt(k * (cells - k) / (cells - 1)))"), 6))
    return around.join(cities, "city_id").select("city_id", "cell_row", "cell_col", "n_incidents", scored.alias("z_score"))


def incident_hotspot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per city and map cell, with a score that tells hot spots from chance.

    Copies count once; rows without a position are left out, also those placed at 0, 0.
    """
    def cell(position: str) -> Column:
        return F.floor(F.col(position) * CELLS_PER_DEGREE)
    placed = distinct_incidents(spark, data_dir).where(
        "latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude) and (latitude <> 0 or longitude <> 0)")
    return score_hot_spots(materialize(
        placed.groupBy("city_id", cell("latitude").alias("cell_row"), cell("longitude").alias("cell_col"))
        .agg(F.count("*").alias("n_incidents"))))


def unusual_hours(series: DataFrame) -> DataFrame:
    """Hours with more incidents than the upper box-plot fence of the city's same weekday and hour.

    ``series`` needs ``city_id``, ``hour``, ``pos`` and ``n_incidents``. Adds ``usual``, the
    median of those hours, and ``run``, which is the same in an unbroken run of unusual hours.
    """
    kind = {"weekday": F.weekday(F.substring("hour", 1, 10).cast("date")), "hour_of_day": F.substring("hour", 12, 2)}
    series = series.withColumns(kind)
    keys = ["city_id", *kind]
    usual = series.groupBy(*keys).agg(F.percentile("n_incidents", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    above = series.join(usual, keys).where("n_incidents > q[2] + 1.5 * (q[2] - q[0])")
    order = F.row_number().over(Window.partitionBy("city_id").orderBy("pos"))
    return above.select("city_id", "hour", "n_incidents", F.col("q")[1].alias("usual"), (F.col("pos") - order).alias("run"))


def disruption_episodes(hours: DataFrame, roads: DataFrame) -> DataFrame:
    """One row per run of unusual hours, with the road that most of its incidents name.

    ``hours`` is what :func:`unusual_hours` returns; ``roads`` has ``city_id``, ``hour`` and ``roads``, an
    array of different names, per incident. Ties go to the earliest hour and the first road.
    """
    episodes = hours.groupBy("city_id", "run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count("*").alias("n_hours"),
        F.sum("n_incidents").alias("n_incidents"), F.sum("usual").alias("usual"),
        F.min(F.struct(-F.col("n_incidents"), "hour"))["hour"].alias("peak_hour"))
    named = (roads.join(hours.select("city_id", "hour", "run"), ["city_id", "hour"])
             .select("city_id", "run", F.explode("roads").alias("road")).groupBy("city_id", "run", "road").agg(F.count("*").alias("n")))
    main = named.groupBy("city_id", "run").agg(F.min(F.struct(-F.col("n"), "road"))["road"].alias("main_road"))
    return episodes.join(main, ["city_id", "run"], "left").drop("run")


def traffic_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of hours in which a city had unusually many incidents for the weekday and hour."""
    incidents = materialize(backfill_roads(distinct_incidents(spark, data_dir)).select(
        "city_id", hour_key("incident_date").alias("hour"), named_roads("affected_roads").alias("roads")))
    counts = materialize(bucket_agg(incidents, ["city_id"], "hour", []))
    times = counts.select("city_id", hour_key_to_ts("hour").alias("hour_ts")).where("hour_ts is not null")
    calendar = hour_calendar(time_bounds(times, ["city_id"], "hour_ts"), ["city_id"])
    return disruption_episodes(materialize(unusual_hours(fill_gaps(calendar, counts, ["city_id"], []))), incidents)


# Counts per city and cell with the Getis-Ord score of the cells around each.
HOT_SPOTS_SQL = """
WITH c AS (SELECT city_id, CAST(floor(200 * latitude) AS BIGINT) AS r, CAST(floor(200 * longitude) AS BIGINT) AS c, count(*) AS n
           FROM (SELECT DISTINCT * FROM incidents)
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
             AND NOT (latitude = 0 AND longitude = 0) GROUP BY 1, 2, 3),
t AS (SELECT city_id, count(*) AS cells, avg(n) AS m, stddev_pop(n) AS d, min(n) = max(n) AS flat FROM c GROUP BY 1),
a AS (SELECT x.city_id, x.r, x.c, any_value(x.n) AS n, count(*) AS k, sum(y.n) AS s
      FROM c x JOIN c y ON x.city_id = y.city_id AND y.r BETWEEN x.r - 1 AND x.r + 1 AND y.c BETWEEN x.c - 1 AND x.c + 1
      GROUP BY 1, 2, 3)
SELECT city_id, r AS cell_row, c AS cell_col, n AS n_incidents,
  CASE WHEN NOT flat AND k < cells THEN round((s - k * m) / (d * sqrt(k * (cells - k) / (cells - 1))), 6) END AS z_score
FROM a JOIN t USING (city_id)
"""
