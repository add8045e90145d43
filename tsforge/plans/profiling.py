"""Data-quality and distribution profiles of the incident feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.functions.scalar import first_match
from tsforge.operators.dedupe import exact_dedupe
from tsforge.operators.profile import (
    all_groups,
    approx_quantiles,
    box_stats,
    category_shares,
    exact_quantiles,
    iqr_fences,
    iqr_filter,
    long_measures,
    quality_report,
    summary_stats,
    within_fences,
)
from tsforge.session import materialize, store_table
from tsforge.sources.tables import INCIDENT_COLUMNS, INCIDENT_MEASURES, nan_to_null, read_incidents

# The five delay-magnitude labels of the feed, matched exactly.
MAGNITUDE_LABELS = ["Moderate", "Major", "Minor", "Undefined", "Unknown Delay"]
# National-road code: an upper-case N followed by digits, anywhere in the text.
ROAD_CODE_PATTERN = "N[0-9]+"
QUEUE_MEASURES = ["length_in_meters", "delay_in_seconds"]


def distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_dedupe(read_incidents(spark, data_dir))


def stored_distinct(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The deduplicated feed, narrowed to ``columns`` and stored once.

    The statistics read it in several branches (values, groups, fences); storing
    the narrow projection means the feed is shuffled for deduplication once.
    """
    return materialize(distinct_incidents(spark, data_dir).select(*columns))


def incident_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: type, row/distinct-row counts, nulls, values in repeats."""
    return quality_report(read_incidents(spark, data_dir).select(*INCIDENT_COLUMNS))


def backfill_roads(df: DataFrame) -> DataFrame:
    """Fill a NULL ``affected_roads`` with the first road code found in ``to_road``."""
    found = first_match("to_road", ROAD_CODE_PATTERN)
    return df.withColumns({
        "affected_roads": F.coalesce(F.col("affected_roads"), found),
        "backfilled": F.col("affected_roads").isNull() & found.isNotNull(),
    })


def incident_road_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole deduplicated feed with road codes backfilled from ``to_road``."""
    return backfill_roads(distinct_incidents(spark, data_dir))


def incident_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe table of length, delay and position per city."""
    base = stored_distinct(spark, data_dir, ["city_id", *INCIDENT_MEASURES])
    return summary_stats(long_measures(base, ["city_id"], INCIDENT_MEASURES), ["city_id", "measure"])


def delay_magnitude_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the five delay magnitudes per city and their percentages."""
    shares = category_shares(distinct_incidents(spark, data_dir), ["city_id"],
                             "magnitude_of_delay_desc", MAGNITUDE_LABELS, label_col="magnitude")
    return shares.select("city_id", "magnitude", F.col("n").cast("bigint"), "pct")


def incident_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of queue length and delay per city."""
    base = stored_distinct(spark, data_dir, ["city_id", *QUEUE_MEASURES])
    return box_stats(long_measures(base, ["city_id"], QUEUE_MEASURES), ["city_id", "measure"])


def incident_box_stats_by_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures per delay magnitude after each city's length outliers go."""
    base = stored_distinct(spark, data_dir, ["city_id", "magnitude_of_delay_desc", *QUEUE_MEASURES])
    kept = materialize(iqr_filter(base, ["city_id"], "length_in_meters"))
    kept = kept.where(F.col("magnitude_of_delay_desc").isNotNull()).withColumnRenamed(
        "magnitude_of_delay_desc", "magnitude")
    long = long_measures(kept, ["city_id", "magnitude"], QUEUE_MEASURES)
    out = box_stats(long, ["city_id", "magnitude", "measure"])
    return out.select("city_id", "magnitude", "measure", "n", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "n_outliers")


def iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the per-city 1.5·IQR rule on length and, separately, on delay."""
    feed = store_table(distinct_incidents(spark, data_dir))
    fences = iqr_fences(feed, ["city_id"], QUEUE_MEASURES)
    passed = F.array_compact(F.array(*[F.when(within_fences(c), F.lit(c)) for c in QUEUE_MEASURES]))
    return (feed.join(fences, "city_id")
            .select(F.explode(passed).alias("filter_column"), *INCIDENT_COLUMNS))


def exact_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and IQR of length and delay per city."""
    base = stored_distinct(spark, data_dir, ["city_id", *QUEUE_MEASURES])
    long = long_measures(base, ["city_id"], QUEUE_MEASURES)
    q = exact_quantiles(long, ["city_id", "measure"])
    out = all_groups(long, ["city_id", "measure"]).join(q, ["city_id", "measure"], "left")
    return out.select("city_id", "measure", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
                      "q25", "q50", "q75", (F.col("q75") - F.col("q25")).alias("iqr"))


def approx_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of length and delay per city, bounded memory."""
    long = long_measures(distinct_incidents(spark, data_dir), ["city_id"], QUEUE_MEASURES)
    return approx_quantiles(long, ["city_id", "measure"])


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _long_sql(source: str, ids: str, measures: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT {ids}, '{m}' AS measure, {_nan_free(m)} AS value FROM {source}" for m in measures)


DISTINCT_INCIDENTS_SQL = "(SELECT DISTINCT * FROM incidents)"

# Profile of every feed column, repeats included.
_QUALITY_PARTS = []
for _c, _t in [("incident_id", "bigint"), ("city_id", "bigint"), ("incident_date", "string"),
               ("magnitude_of_delay_desc", "string"), ("incident_category_desc", "string"),
               ("length_in_meters", "double"), ("delay_in_seconds", "double"), ("latitude", "double"),
               ("longitude", "double"), ("from_road", "string"), ("to_road", "string"),
               ("affected_roads", "string"), ("ingested_at", "timestamp_ntz")]:
    _present = f"({_nan_free(_c)}) IS NOT NULL" if _t == "double" else f"{_c} IS NOT NULL"
    _QUALITY_PARTS.append(
        f"SELECT '{_c}' AS column_name, '{_t}' AS data_type, CAST(sum(c) AS BIGINT) AS n_rows, "
        f"CAST(count(*) AS BIGINT) AS distinct_rows, "
        f"CAST(sum(CASE WHEN {_present} THEN c ELSE 0 END) AS BIGINT) AS non_null, "
        f"CAST(sum(CASE WHEN {_present} THEN 0 ELSE c END) AS BIGINT) AS nulls, "
        f"sum(CASE WHEN {_present} THEN 0 ELSE c END) > 0 AS has_nulls, "
        f"CAST(sum(CASE WHEN {_present} AND c > 1 THEN c ELSE 0 END) AS BIGINT) AS dup_non_null FROM g")
INCIDENT_QUALITY_SQL = ("WITH g AS (SELECT *, count(*) AS c FROM incidents GROUP BY ALL) "
                        + " UNION ALL ".join(_QUALITY_PARTS))

# Whole deduplicated feed with affected_roads backfilled from to_road.
ROAD_BACKFILL_SQL = f"""
SELECT incident_id, city_id, incident_date, magnitude_of_delay_desc, incident_category_desc,
  length_in_meters, delay_in_seconds, latitude, longitude, from_road, to_road,
  coalesce(affected_roads, NULLIF(regexp_extract(to_road, '{ROAD_CODE_PATTERN}'), '')) AS affected_roads,
  ingested_at,
  affected_roads IS NULL AND coalesce(regexp_matches(to_road, '{ROAD_CODE_PATTERN}'), false) AS backfilled
FROM {DISTINCT_INCIDENTS_SQL}
"""

# Describe table per city and measure.
MEASURE_SUMMARY_SQL = f"""
WITH l AS ({_long_sql(DISTINCT_INCIDENTS_SQL, "city_id", INCIDENT_MEASURES)})
SELECT city_id, measure, CAST(count(value) AS BIGINT) AS n,
  round_even(avg(value), 2) AS mean, round_even(stddev_samp(value), 2) AS std,
  round_even(min(value), 2) AS min, round_even(quantile_cont(value, 0.25), 2) AS q25,
  round_even(quantile_cont(value, 0.5), 2) AS q50, round_even(quantile_cont(value, 0.75), 2) AS q75,
  round_even(max(value), 2) AS max
FROM l GROUP BY 1, 2
"""

# Five magnitude labels per city with their share of the listed labels.
MAGNITUDE_SHARES_SQL = f"""
WITH c AS (SELECT DISTINCT city_id FROM incidents),
labels AS (SELECT * FROM (VALUES {", ".join(f"('{m}')" for m in MAGNITUDE_LABELS)}) t(magnitude)),
n AS (SELECT city_id, magnitude_of_delay_desc AS magnitude, count(*) AS n FROM {DISTINCT_INCIDENTS_SQL}
      WHERE magnitude_of_delay_desc IN ({", ".join(f"'{m}'" for m in MAGNITUDE_LABELS)}) GROUP BY 1, 2),
j AS (SELECT c.city_id, labels.magnitude, coalesce(n.n, 0) AS n
      FROM c CROSS JOIN labels LEFT JOIN n ON n.city_id = c.city_id AND n.magnitude = labels.magnitude)
SELECT city_id, magnitude, CAST(n AS BIGINT) AS n,
  CASE WHEN sum(n) OVER (PARTITION BY city_id) > 0
       THEN round_even(n * 100.0 / sum(n) OVER (PARTITION BY city_id), 2) ELSE 0.0 END AS pct
FROM j
"""


def _box_sql(long_sql: str, group: str, extra_cols: bool = True) -> str:
    gcols = [g.strip() for g in group.split(",")]
    on = " AND ".join(f"v.{g} = q.{g}" for g in gcols)
    sel_extra = "q.iqr, q.lower_fence, q.upper_fence," if extra_cols else ""
    return f"""
WITH l AS ({long_sql}),
grp AS (SELECT DISTINCT {group} FROM l),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
q0 AS (SELECT {group}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
              quantile_cont(value, 0.75) AS q3 FROM v GROUP BY {group}),
q AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q0),
t AS (SELECT {", ".join(f"q.{g}" for g in gcols)},
             min(CASE WHEN v.value >= q.lower_fence THEN v.value END) AS lw,
             max(CASE WHEN v.value <= q.upper_fence THEN v.value END) AS uw,
             sum(CASE WHEN v.value < q.lower_fence OR v.value > q.upper_fence THEN 1 ELSE 0 END) AS n_out
      FROM v JOIN q ON {on} GROUP BY {", ".join(f"q.{g}" for g in gcols)})
SELECT {", ".join(f"grp.{g}" for g in gcols)}, CAST(coalesce(q.n, 0) AS BIGINT) AS n, q.q1, q.median, q.q3,
  {sel_extra}
  least(t.lw, q.q1) AS lower_whisker, greatest(t.uw, q.q3) AS upper_whisker, CAST(t.n_out AS BIGINT) AS n_outliers
FROM grp LEFT JOIN q ON {" AND ".join(f"grp.{g} = q.{g}" for g in gcols)}
LEFT JOIN t ON {" AND ".join(f"grp.{g} = t.{g}" for g in gcols)}
"""


# Box-plot figures of length and delay per city.
BOX_STATS_SQL = _box_sql(_long_sql(DISTINCT_INCIDENTS_SQL, "city_id", QUEUE_MEASURES), "city_id, measure")


def _iqr_kept_sql(column: str) -> str:
    return f"""
SELECT d.* FROM {DISTINCT_INCIDENTS_SQL} d JOIN (
  SELECT city_id, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM (SELECT city_id, {_nan_free(column)} AS v FROM {DISTINCT_INCIDENTS_SQL}) WHERE v IS NOT NULL GROUP BY 1
) f ON d.city_id = f.city_id
WHERE {_nan_free("d." + column)} BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)"""


# Box-plot figures per city and magnitude after the per-city length filter.
BOX_STATS_BY_MAGNITUDE_SQL = _box_sql(
    _long_sql(f"({_iqr_kept_sql('length_in_meters')}) k WHERE magnitude_of_delay_desc IS NOT NULL",
              "city_id, magnitude_of_delay_desc AS magnitude", QUEUE_MEASURES),
    "city_id, magnitude, measure", extra_cols=False)

# Rows kept by each of the two per-city IQR filters.
IQR_FILTER_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS filter_column, * FROM ({_iqr_kept_sql(c)})" for c in QUEUE_MEASURES)

# Exact quartiles and IQR per city and measure.
EXACT_QUANTILES_SQL = f"""
WITH l AS ({_long_sql(DISTINCT_INCIDENTS_SQL, "city_id", QUEUE_MEASURES)})
SELECT city_id, measure, CAST(count(value) AS BIGINT) AS n, quantile_cont(value, 0.25) AS q25,
  quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
FROM l GROUP BY 1, 2
"""


def incident_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each incident category per city, its percentage, and how many lack a road."""
    counts = (distinct_incidents(spark, data_dir).where("incident_category_desc is not null")
              .groupBy("city_id", F.col("incident_category_desc").alias("category"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("affected_roads").isNull()).alias("n_without_road")))
    total = F.sum("n").over(Window.partitionBy("city_id"))
    return counts.select("city_id", "category", "n", (100.0 * F.col("n") / total).alias("pct"), "n_without_road")


def named_roads(text: str) -> Column:
    """The different road codes in a comma-separated list."""
    return F.array_distinct(F.filter(F.transform(F.split(text, ","), lambda c: F.trim(c)), lambda c: c != ""))


def road_incident_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads of every city by number of incidents, with the delay and queues on them.

    Missing road lists are filled from the road description; a row counts once
    for every different road it names.
    """
    filled = backfill_roads(distinct_incidents(spark, data_dir))
    roads = filled.select("city_id", "backfilled", nan_to_null("delay_in_seconds").alias("delay"),
                          nan_to_null("length_in_meters").alias("length"), F.explode(named_roads("affected_roads")).alias("road"))
    found = roads.groupBy("city_id", "road").agg(
        F.count("*").alias("n_incidents"), F.count_if("backfilled").alias("n_backfilled"),
        F.sum("delay").alias("total_delay"), F.avg("length").alias("mean_length"))
    rank = F.rank().over(Window.partitionBy("city_id").orderBy(F.desc("n_incidents")))
    return found.withColumn("rank_no", rank)
