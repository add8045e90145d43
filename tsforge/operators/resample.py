"""Event log -> gap-free regular series.

The pipeline is: drop exact copies, bucket events by hour and aggregate, build a
calendar of every hour between each key's first and last bucket, left-join the
aggregates onto it and fill the empty hours. Aggregation happens before the
join, so the join only sees one row per key and hour.

Positions are arithmetic (hours since the key's first hour), so no window or
sort over a whole series is needed to number the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsforge.functions.scalar import hour_key, hour_key_to_ts
from tsforge.operators.dedupe import exact_dedupe
from tsforge.session import materialize
from tsforge.sources.tables import INCIDENT_MEASURES, nan_to_null


def bucket_agg(df: DataFrame, keys: Sequence[str], bucket: str, measures: Sequence[str],
               count_col: str = "n_incidents") -> DataFrame:
    """Per key and bucket: row count and NaN-skipping means of ``measures``."""
    return df.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias(count_col),
        *[F.avg(nan_to_null(m)).alias(m) for m in measures],
    )


def time_bounds(buckets: DataFrame, keys: Sequence[str], bucket_ts: str) -> DataFrame:
    """First and last bucket per key."""
    return buckets.groupBy(*keys).agg(F.min(bucket_ts).alias("first_ts"),
                                      F.max(bucket_ts).alias("last_ts"))


def hour_calendar(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every hour from ``first_ts`` to ``last_ts`` (both included) per key.

    Days are exploded first and then the 24 hours of each day, so no row ever
    holds an array longer than the number of days of one key. Returns keys,
    ``hour`` (text key), ``hour_ts``, ``pos`` (0-based) and ``n`` (hours in the
    key's calendar).
    """
    first_hour = F.hour("first_ts")
    days = bounds.select(
        *keys, "first_ts", "last_ts",
        F.posexplode(F.sequence(F.to_date("first_ts"), F.to_date("last_ts"))).alias("day_idx", "day"),
    )
    hours = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    pos = F.col("day_idx") * 24 + F.col("h") - first_hour
    n = (F.datediff(F.to_date("last_ts"), F.to_date("first_ts")) * 24
         + F.hour("last_ts") - first_hour + 1)
    hour_ts = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"),
                                   F.col("h"), F.lit(0), F.lit(0))
    cal = hours.select(*keys, hour_ts.alias("hour_ts"), pos.cast("bigint").alias("pos"),
                       n.cast("bigint").alias("n"))
    cal = cal.where((F.col("pos") >= 0) & (F.col("pos") < F.col("n")))
    return cal.withColumn("hour", F.substring(F.col("hour_ts").cast("string"), 1, 13))


def hourly_buckets(events: DataFrame, keys: Sequence[str], measures: Sequence[str] = INCIDENT_MEASURES,
                   time_text: str = "incident_date", dedupe: bool = True) -> DataFrame:
    """Deduplicated events aggregated per key and hour key."""
    base = exact_dedupe(events) if dedupe else events
    base = base.withColumn("hour", hour_key(time_text))
    return bucket_agg(base, keys, "hour", measures)


def fill_gaps(calendar: DataFrame, buckets: DataFrame, keys: Sequence[str], measures: Sequence[str],
              count_col: str = "n_incidents", measure_fill: float | None = 0.0) -> DataFrame:
    """Left-join bucket aggregates onto the calendar and fill empty hours.

    The count becomes 0. Measures get ``measure_fill``; with ``0.0`` both empty
    hours and hours without any value get 0, and with ``None`` they stay NULL.
    """
    joined = calendar.join(buckets, [*keys, "hour"], "left")
    fills = {count_col: F.coalesce(F.col(count_col), F.lit(0).cast("bigint"))}
    if measure_fill is not None:
        fills.update({m: F.coalesce(F.col(m), F.lit(float(measure_fill))) for m in measures})
    return joined.withColumns(fills)


def hourly_series(events: DataFrame, keys: Sequence[str] = ("city_id",),
                  measures: Sequence[str] = INCIDENT_MEASURES, measure_fill: float | None = 0.0,
                  test_hours: int | None = 50, time_text: str = "incident_date") -> DataFrame:
    """The gap-free hourly series per key, with ``pos`` and a train/test ``role``.

    ``role`` is 'test' for each key's last ``test_hours`` calendar hours.
    """
    keys = list(keys)
    # stored once, as both the bounds and the counts are taken from it
    buckets = materialize(hourly_buckets(events, keys, measures, time_text))
    bucket_ts = buckets.select(*keys, hour_key_to_ts("hour").alias("hour_ts"))
    bounds = time_bounds(bucket_ts.where(F.col("hour_ts").isNotNull()), keys, "hour_ts")
    cal = hour_calendar(bounds, keys)
    series = fill_gaps(cal, buckets, keys, measures, measure_fill=measure_fill)
    if test_hours is not None:
        series = series.withColumn(
            "role", F.when(F.col("pos") >= F.col("n") - test_hours, "test").otherwise("train"))
    return series
