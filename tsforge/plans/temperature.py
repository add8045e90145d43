"""Monthly station temperature profiles, cleaning, positions and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.operators.dedupe import repeated_rows
from tsforge.operators.profile import (
    all_groups,
    approx_quantiles,
    box_stats,
    long_measures,
    summary_stats,
)
from tsforge.operators.series import edge_means, missing_months, series_long, with_position
from tsforge.operators.splits import expanding_folds, validation_split
from tsforge.session import materialize
from tsforge.sources.tables import MODEL_MEASURES, TEMPERATURE_MEASURES, nan_to_null, read_temperatures

EDGE_ROWS = 120


def positioned(df: DataFrame) -> DataFrame:
    """Station rows numbered in ``dt`` order (``pos``) with the series length ``n``.

    Numbering runs per station and year, offset by earlier years' counts.
    """
    return with_position(df, ["station_id"], ["dt"], block=F.year("dt"))


def complete_cases(temps: DataFrame) -> DataFrame:
    """Drop the ocean columns, then every row missing any model measure."""
    kept = temps.select("station_id", "dt", *MODEL_MEASURES)
    cond = F.lit(True)
    for m in MODEL_MEASURES:
        # IS NOT NULL reaches the Parquet scan; the NaN test runs after it
        cond = cond & F.col(m).isNotNull() & ~F.isnan(m)
    return kept.where(cond)


def temperature_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all six model measures, as the forecasters take them."""
    return complete_cases(read_temperatures(spark, data_dir))


def complete_positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with ``pos`` and ``n``, computed once into checkpoint storage
    because scalers, windows and folds all read them."""
    return materialize(positioned(complete_cases(read_temperatures(spark, data_dir))))


def temperature_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of every monthly row in its station's series, and n."""
    return positioned(read_temperatures(spark, data_dir)).select("station_id", "dt", "pos", "n")


def temperature_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and later rows per station whose eight measures equal an earlier row's."""
    rep = repeated_rows(read_temperatures(spark, data_dir), ["station_id"], TEMPERATURE_MEASURES, "dt")
    return rep.select("station_id", "dt", "occurrence", *TEMPERATURE_MEASURES)


def temperature_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without a row between each station's first and last month."""
    return missing_months(read_temperatures(spark, data_dir), ["station_id"])


def temperature_edge_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """sum/120 of each measure over the first and last 120 rows per station."""
    return edge_means(positioned(read_temperatures(spark, data_dir)), ["station_id"],
                      TEMPERATURE_MEASURES, EDGE_ROWS)


def temperature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of every measure per station."""
    long = long_measures(read_temperatures(spark, data_dir), ["station_id"], TEMPERATURE_MEASURES)
    return box_stats(long, ["station_id", "measure"]).select(
        "station_id", "measure", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def temperature_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, dt, pos, measure, value) for every present measure value."""
    long = series_long(positioned(read_temperatures(spark, data_dir)), ["station_id", "dt", "pos"],
                       TEMPERATURE_MEASURES)
    return long.select("station_id", "dt", "pos", "measure", "value")


def temperature_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading 90% train, one gap row, trailing validation, per station."""
    return validation_split(complete_positioned(spark, data_dir)).select("station_id", "dt", "pos", "role")


def temperature_expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding time-ordered folds per station."""
    return expanding_folds(complete_positioned(spark, data_dir)).select(
        "station_id", "fold", "pos", "dt", "role")


def temperature_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and measure: row and null counts, summary statistics, date span."""
    temps = read_temperatures(spark, data_dir)
    long = long_measures(temps, ["station_id"], TEMPERATURE_MEASURES)
    stats = summary_stats(long, ["station_id", "measure"])
    span = temps.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    out = stats.join(span, "station_id")
    return out.select("station_id", "measure", "n_rows", F.col("n").alias("non_null"),
                      (F.col("n_rows") - F.col("n")).alias("nulls"), "mean", "std", "min",
                      "q25", "q50", "q75", "max", "first_dt", "last_dt")


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of every measure per station."""
    long = long_measures(read_temperatures(spark, data_dir), ["station_id"], TEMPERATURE_MEASURES)
    q = approx_quantiles(long, ["station_id", "measure"])
    return all_groups(long, ["station_id", "measure"]).join(q, ["station_id", "measure"], "left").select(
        "station_id", "measure", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "q25", "q50", "q75")


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_ALL = ", ".join(TEMPERATURE_MEASURES)
_MODEL = ", ".join(MODEL_MEASURES)
COMPLETE_WHERE = " AND ".join(f"{_nan_free(m)} IS NOT NULL" for m in MODEL_MEASURES)

# Rows holding all six model measures.
COMPLETE_CASES_SQL = f"SELECT station_id, dt, {_MODEL} FROM temperatures WHERE {COMPLETE_WHERE}"

# Position of every row in its station's dt order, and the series length.
ROW_POSITIONS_SQL = """
SELECT station_id, dt, CAST(row_number() OVER (PARTITION BY station_id ORDER BY dt) - 1 AS BIGINT) AS pos,
       CAST(count(*) OVER (PARTITION BY station_id) AS BIGINT) AS n
FROM temperatures
"""

# Repeats of an earlier row of the same station on the eight measures.
REPEATED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT station_id, dt, CAST(row_number() OVER (PARTITION BY station_id, {_ALL} ORDER BY dt) AS BIGINT) AS occurrence,
         {", ".join(f"{_nan_free(m)} AS {m}" for m in TEMPERATURE_MEASURES)}
  FROM temperatures) WHERE occurrence > 1
"""

# Months without a row between each station's first and last month.
MISSING_MONTHS_SQL = """
WITH m AS (SELECT DISTINCT station_id, dt FROM temperatures),
g AS (SELECT station_id, dt, lead(dt) OVER (PARTITION BY station_id ORDER BY dt) AS nxt FROM m),
gaps AS (SELECT station_id, dt + INTERVAL 1 MONTH AS run_start,
                date_diff('month', dt, nxt) - 1 AS run_length FROM g WHERE date_diff('month', dt, nxt) > 1)
SELECT station_id, CAST(unnest(generate_series(run_start, run_start + (run_length - 1) * INTERVAL 1 MONTH,
       INTERVAL 1 MONTH)) AS DATE) AS dt, CAST(run_start AS DATE) AS run_start, CAST(run_length AS BIGINT) AS run_length
FROM gaps
"""

# sum/120 over the first and last 120 rows per station and measure.
EDGE_MEANS_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY dt) - 1 AS pos,
                  count(*) OVER (PARTITION BY station_id) AS n FROM temperatures),
l AS ({" UNION ALL ".join(f"SELECT station_id, pos, n, '{m}' AS measure, coalesce({_nan_free(m)}, 0) AS v FROM p" for m in TEMPERATURE_MEASURES)})
SELECT station_id, measure, sum(CASE WHEN pos < {EDGE_ROWS} THEN v ELSE 0 END) / {EDGE_ROWS} AS first_mean,
       sum(CASE WHEN pos >= n - {EDGE_ROWS} THEN v ELSE 0 END) / {EDGE_ROWS} AS last_mean
FROM l GROUP BY 1, 2
"""

# Long table of present measure values with row positions.
SERIES_LONG_SQL = f"""
WITH p AS (SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY dt) - 1 AS BIGINT) AS pos FROM temperatures)
SELECT * FROM ({" UNION ALL ".join(f"SELECT station_id, dt, pos, '{m}' AS measure, {_nan_free(m)} AS value FROM p" for m in TEMPERATURE_MEASURES)})
WHERE value IS NOT NULL
"""

_COMPLETE_POS = f"""(SELECT station_id, dt, CAST(row_number() OVER (PARTITION BY station_id ORDER BY dt) - 1 AS BIGINT) AS pos,
       CAST(count(*) OVER (PARTITION BY station_id) AS BIGINT) AS n, {_MODEL}
  FROM temperatures WHERE {COMPLETE_WHERE})"""

# 90% train, one gap row, validation after it.
VALIDATION_SPLIT_SQL = f"""
SELECT station_id, dt, pos,
  CASE WHEN pos < floor(n * 90 / 100) THEN 'train' WHEN pos = floor(n * 90 / 100) THEN 'gap' ELSE 'validation' END AS role
FROM {_COMPLETE_POS}
"""

# Three expanding folds with train/gap/validation/test roles.
EXPANDING_FOLDS_SQL = f"""
WITH p AS {_COMPLETE_POS},
f AS (SELECT p.*, CAST(fold AS INTEGER) AS fold, n // 4 AS t, n - (3 - fold) * (n // 4) AS s
      FROM p CROSS JOIN (VALUES (0), (1), (2)) v(fold))
SELECT station_id, fold, pos, dt,
  CASE WHEN pos >= s THEN 'test' WHEN pos < floor(s * 90 / 100) THEN 'train'
       WHEN pos = floor(s * 90 / 100) THEN 'gap' ELSE 'validation' END AS role
FROM f WHERE t > 0 AND pos < s + t
"""


def _long_temps() -> str:
    return " UNION ALL ".join(
        f"SELECT station_id, '{m}' AS measure, {_nan_free(m)} AS value FROM temperatures"
        for m in TEMPERATURE_MEASURES)


# Box-plot figures per station and measure.
TEMPERATURE_BOX_STATS_SQL = f"""
WITH l AS ({_long_temps()}),
grp AS (SELECT DISTINCT station_id, measure FROM l),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
q AS (SELECT station_id, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1, 2),
t AS (SELECT q.station_id, q.measure,
             min(CASE WHEN v.value >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.value END) AS lw,
             max(CASE WHEN v.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.value END) AS uw,
             sum(CASE WHEN v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END) AS n_out
      FROM v JOIN q ON v.station_id = q.station_id AND v.measure = q.measure GROUP BY 1, 2)
SELECT grp.station_id, grp.measure, CAST(coalesce(q.n, 0) AS BIGINT) AS n, q.q1, q.median, q.q3,
  least(t.lw, q.q1) AS lower_whisker, greatest(t.uw, q.q3) AS upper_whisker, CAST(t.n_out AS BIGINT) AS n_outliers
FROM grp LEFT JOIN q ON grp.station_id = q.station_id AND grp.measure = q.measure
LEFT JOIN t ON grp.station_id = t.station_id AND grp.measure = t.measure
"""

# Per station and measure: counts, rounded statistics and date span.
TEMPERATURE_PROFILE_SQL = f"""
WITH l AS ({_long_temps()}),
s AS (SELECT station_id, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt FROM temperatures GROUP BY 1)
SELECT l.station_id, measure, CAST(any_value(s.n_rows) AS BIGINT) AS n_rows, CAST(count(value) AS BIGINT) AS non_null,
  CAST(any_value(s.n_rows) - count(value) AS BIGINT) AS nulls,
  round_even(avg(value), 2) AS mean, round_even(stddev_samp(value), 2) AS std, round_even(min(value), 2) AS min,
  round_even(quantile_cont(value, 0.25), 2) AS q25, round_even(quantile_cont(value, 0.5), 2) AS q50,
  round_even(quantile_cont(value, 0.75), 2) AS q75, round_even(max(value), 2) AS max,
  any_value(s.first_dt) AS first_dt, any_value(s.last_dt) AS last_dt
FROM l JOIN s ON l.station_id = s.station_id GROUP BY 1, 2
"""
