"""Long-term change of the stations' temperatures, each for itself and all as one series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.sources.tables import read_table, read_temperatures
from tsforge.sources.validated import tag_temperatures

#: First and last year of the period whose monthly means are a station's baseline.
BASELINE = (1951, 1980)
#: Side of a grid cell in degrees.
CELL = 5
#: Absolute z score from which on chance explains a trend in fewer than one case of twenty.
SIGNIFICANT = 1.96


def valid_land_averages(temps: DataFrame, stations: DataFrame) -> DataFrame:
    """``(station_id, dt, value)`` of known stations' first-of-month records, copies once; ``value`` may be null."""
    valid = tag_temperatures(temps, stations).where(F.col("reason") == "")
    return valid.select("station_id", "dt", F.col("LandAverageTemperature").alias("value")).distinct()


def theil_sen_trends(yearly: DataFrame) -> DataFrame:
    """Robust slope and Mann-Kendall test of each station's ``(station_id, year, value)`` rows.

    Returns ``n_years``, ``first_year``, ``last_year``, ``per_decade`` (ten times the median slope of
    all pairs of years), ``z_score`` and ``significant``. Rows with a null ``value`` only keep
    their station in the result. A station has one value a year, so its pairs fit in one row.
    """
    held = F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("year", "value"))))
    series = yearly.groupBy("station_id").agg(held.alias("years")).withColumn("n", F.size("years"))
    slopes = series.withColumn("slopes", F.array_sort(F.expr("""
        flatten(transform(years, (late, i) -> transform(slice(years, 1, i),
                early -> (late.value - early.value) / (late.year - early.year))))"""))).withColumn("pairs", F.size("slopes"))
    # equal values are neighbours once sorted: the k-th of a group adds what makes t(t - 1)(2t + 5) grow from k - 1 to k
    ties = F.expr("""
        aggregate(array_sort(years.value), struct(double('nan') as value, 0L as k, 0L as total), (s, v) ->
            struct(v as value, if(v = s.value, s.k + 1, 1L) as k,
                   s.total + if(v = s.value, s.k * (6 * s.k + 12), 0L) as total), s -> s.total)""")
    rising = F.expr("aggregate(slopes, 0D, (s, x) -> s + signum(x))")
    tested = slopes.select(
        "*", rising.alias("rising"), (F.expr("bigint(n) * (n - 1) * (2 * n + 5)") - ties).alias("spread"))
    median = F.expr("(slopes[(pairs - 1) div 2] + slopes[pairs div 2]) / 2")
    z = F.when((F.col("n") > 1) & (F.col("spread") > 0),
               (F.col("rising") - F.signum("rising")) / F.sqrt(F.col("spread") / 18))
    return tested.select(
        "station_id", F.col("n").alias("n_years"), F.array_min("years.year").alias("first_year"),
        F.array_max("years.year").alias("last_year"), F.when(F.col("n") > 1, 10 * median).alias("per_decade"),
        z.alias("z_score"), (F.abs(z) > SIGNIFICANT).alias("significant"))


def station_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each station has warmed, by how many degrees a decade, and whether chance could explain it.

    Only years with all twelve months count.
    """
    monthly = valid_land_averages(read_temperatures(spark, data_dir), read_table(spark, data_dir, "stations"))
    yearly = monthly.groupBy("station_id", F.year("dt").alias("year")).agg(
        F.when(F.count("value") == 12, F.round(F.avg("value"), 6)).alias("value"))
    return theil_sen_trends(yearly)


def gridded_anomalies(monthly: DataFrame, stations: DataFrame) -> DataFrame:
    """``(dt, n_stations, n_cells, anomaly)``: departures from the baseline, averaged in grid cells and then by area."""
    month = F.month("dt").alias("month")
    known = monthly.where("value is not null")
    baseline = (known.where(F.year("dt").between(*BASELINE)).groupBy("station_id", month)
                .agg(F.avg("value").alias("usual")))
    row = F.least(F.floor(F.col("latitude") / CELL), F.lit(90 // CELL - 1))
    cells = stations.select("station_id", row.alias("row"), F.floor(F.col("longitude") / CELL).alias("col"))
    by_cell = (known.withColumn("month", F.month("dt")).join(baseline, ["station_id", "month"]).join(cells, "station_id")
               .groupBy("dt", "row", "col").agg(F.avg(F.col("value") - F.col("usual")).alias("anomaly"), F.count("*").alias("n")))
    area = F.cos(F.radians((F.col("row") + 0.5) * CELL))
    return by_cell.groupBy("dt").agg(F.sum("n").alias("n_stations"), F.count("*").alias("n_cells"),
                                     (F.sum(F.col("anomaly") * area) / F.sum(area)).alias("anomaly"))


def global_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature anomaly over all stations, weighted by area, with its mean over the last ten years."""
    stations = read_table(spark, data_dir, "stations")
    series = gridded_anomalies(valid_land_averages(read_temperatures(spark, data_dir), stations), stations)
    # one row a month by now, so a single ordered window is small whatever the number of stations
    at = F.year("dt") * 12 + F.month("dt")
    decade = Window.orderBy("at").rangeBetween(-119, 0)
    first = F.min("at").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    return series.withColumn("at", at).select(
        "dt", "n_stations", "n_cells", "anomaly",
        F.when(F.col("at") - 119 >= first, F.avg("anomaly").over(decade)).alias("decade_mean"))


_LAND_AVERAGES_SQL = """
  SELECT DISTINCT station_id, dt, CASE WHEN isnan(LandAverageTemperature) THEN NULL ELSE LandAverageTemperature END AS value
  FROM temperatures WHERE station_id IN (SELECT station_id FROM stations) AND day(dt) = 1"""

# Median slope of all pairs of complete years, and the Mann-Kendall test.
WARMING_TRENDS_SQL = f"""
WITH m AS ({_LAND_AVERAGES_SQL}),
y AS (SELECT station_id, year(dt) AS year, round(avg(value), 6) AS value FROM m GROUP BY 1, 2 HAVING count(value) = 12),
p AS (SELECT a.station_id, median((b.value - a.value) / (b.year - a.year)) AS slope, sum(sign(b.value - a.value)) AS s
      FROM y a JOIN y b ON a.station_id = b.station_id AND a.year < b.year GROUP BY 1),
t AS (SELECT station_id, sum(t * (t - 1) * (2 * t + 5)) AS ties
      FROM (SELECT station_id, value, count(*) AS t FROM y GROUP BY 1, 2) GROUP BY 1),
n AS (SELECT station_id, count(*) AS n, min(year) AS f, max(year) AS l FROM y GROUP BY 1),
z AS (SELECT s.station_id, coalesce(n.n, 0) AS n, f, l, 10 * slope AS per_decade,
        CASE WHEN n.n * (n.n - 1) * (2 * n.n + 5) > ties
             THEN (s - sign(s)) / sqrt((n.n * (n.n - 1) * (2 * n.n + 5) - ties) / 18) END AS z_score
      FROM (SELECT DISTINCT station_id FROM m) s LEFT JOIN n USING (station_id) LEFT JOIN t USING (station_id)
      LEFT JOIN p USING (station_id))
SELECT station_id, CAST(n AS INTEGER) AS n_years, CAST(f AS INTEGER) AS first_year, CAST(l AS INTEGER) AS last_year,
  per_decade, z_score, abs(z_score) > 1.96 AS significant FROM z
"""

# Area-weighted anomalies of all stations, with their mean over the last 120 months.
GLOBAL_SERIES_SQL = f"""
WITH m AS (SELECT * FROM ({_LAND_AVERAGES_SQL}) WHERE value IS NOT NULL),
b AS (SELECT station_id, month(dt) AS month, avg(value) AS usual FROM m WHERE year(dt) BETWEEN 1951 AND 1980 GROUP BY 1, 2),
c AS (SELECT dt, least(floor(latitude / 5), 17) AS r, floor(longitude / 5) AS c, avg(value - usual) AS anomaly, count(*) AS n
      FROM m JOIN b ON m.station_id = b.station_id AND month(m.dt) = b.month JOIN stations s ON s.station_id = m.station_id
      GROUP BY 1, 2, 3),
g AS (SELECT dt, CAST(sum(n) AS BIGINT) AS n_stations, count(*) AS n_cells,
        sum(anomaly * cos(radians(5 * r + 2.5))) / sum(cos(radians(5 * r + 2.5))) AS anomaly FROM c GROUP BY 1)
SELECT dt, n_stations, n_cells, anomaly,
  CASE WHEN dt - INTERVAL 119 MONTH >= (SELECT min(dt) FROM g)
       THEN (SELECT avg(h.anomaly) FROM g h WHERE h.dt <= g.dt AND h.dt >= g.dt - INTERVAL 119 MONTH) END AS decade_mean
FROM g
"""
