"""Streaming deduplication and hourly aggregation of the incident feed.

Every micro-batch goes through ``foreachBatch`` into a store of distinct rows,
partitioned by incident month:

1. the batch's distinct rows are anti-joined with the stored rows of the months
   the batch touches (a semi-join prunes the partitions at run time), and only
   rows never seen before are appended;
2. derived tables (hourly counts, late records) are recomputed for the touched
   months from the stored rows and replace those month partitions.

Exact copies are never counted twice, whichever micro-batches they arrive in,
and no row is dropped for lateness: a late row lands in its month partition and
that month is recomputed. Step 1 makes a replayed batch append nothing and step 2
is a pure function of the stored rows, so a batch replayed after a failure, or
a restart from the checkpoint, leaves the outputs unchanged. No streaming state
grows with the feed: the only state is the stored table itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.functions.scalar import hour_key, hour_key_to_ts
from tsforge.operators.resample import bucket_agg
from tsforge.session import checkpoint_root, data_files, list_dir, path_exists, source_tag
from tsforge.sources.tables import INCIDENT_COLUMNS, INCIDENT_MEASURES, INCIDENTS_SCHEMA, nan_to_null

LATE_AFTER_HOURS = 24
STORED_SCHEMA = T.StructType(list(INCIDENTS_SCHEMA.fields) + [T.StructField("month", T.StringType())])


def incident_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                    table: str = "incidents") -> DataFrame:
    """The feed table(s) of ``data_dir``, files or folders of part files, read as a file stream with a fixed schema."""
    reader = spark.readStream.schema(INCIDENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir}/{table}*.parquet")


def with_month(df: DataFrame) -> DataFrame:
    """Storage partition of a feed row: the month of its incident, 'YYYY-MM'."""
    return df.withColumn("month", F.substring("incident_date", 1, 7))


def row_match(left: str, right: str) -> F.Column:
    """Null-safe equality on every feed column (NaN equals NaN in Spark SQL)."""
    cond = F.col(f"{left}._rk") == F.col(f"{right}._rk")
    for c in INCIDENT_COLUMNS:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def row_key() -> F.Column:
    return F.xxhash64(*[F.col(c) for c in INCIDENT_COLUMNS])


class DistinctIncidentStore:
    """Distinct feed rows on storage, partitioned by incident month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self, months: DataFrame | None = None) -> DataFrame:
        """Stored rows; with ``months`` (a one-column table), only those partitions,
        pruned at run time by the semi-join."""
        stored = self.spark.read.schema(STORED_SCHEMA).parquet(self.path)
        if months is not None:
            stored = stored.join(months, "month", "left_semi")
        return stored

    def add(self, batch: DataFrame) -> DataFrame:
        """Append the batch's rows not stored yet; return the months it touches."""
        rows = with_month(batch.select(*INCIDENT_COLUMNS).dropDuplicates())
        months = with_month(batch).select("month").distinct()
        new = rows
        if self.exists():
            stored = self.read(months).withColumn("_rk", row_key())
            new = (rows.withColumn("_rk", row_key()).alias("b")
                   .join(stored.alias("s"), row_match("b", "s"), "left_anti").drop("_rk"))
        spread(new, "incident_date").write.mode("append").partitionBy("month").parquet(self.path)
        return months


def spread(rows: DataFrame, time_col: str) -> DataFrame:
    """Deal the rows of a month over tasks by day, and those of a day by a hash of the row."""
    return rows.repartition("month", F.substring(time_col, 1, 10), F.pmod(F.xxhash64(*rows.columns), F.lit(16)))


def replace_months(df: DataFrame, path: str) -> None:
    """Overwrite only the month partitions present in ``df``."""
    (spread(df, "hour" if "hour" in df.columns else "incident_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Per city and hour of distinct rows: count and NaN-skipping means."""
    return bucket_agg(rows.withColumn("hour", hour_key("incident_date")), ["month", "city_id"], "hour",
                      INCIDENT_MEASURES)


def late_flag(hours: int = LATE_AFTER_HOURS) -> F.Column:
    """True when a row arrived more than ``hours`` after the end of its hour."""
    end = hour_key_to_ts(hour_key("incident_date")) + F.expr("INTERVAL 1 HOUR")
    return F.col("ingested_at") > end + F.expr(f"INTERVAL {hours} HOURS")


def on_time_counts(rows: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    late = late_flag(hours)
    tagged = rows.withColumns({"hour": hour_key("incident_date"), "_late": F.coalesce(late, F.lit(False))})
    on_time = F.col("_late") == F.lit(False)
    return tagged.groupBy("month", "city_id", "hour").agg(
        F.count_if(on_time).alias("n_on_time"),
        F.count_if(F.col("_late")).alias("n_late"),
        *[F.avg(F.when(on_time, nan_to_null(m))).alias(m) for m in INCIDENT_MEASURES],
    )


def run_stream(spark: SparkSession, source: DataFrame, job_root: str,
               derive: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Run ``source`` to completion into the distinct store and derived tables.

    ``derive`` maps an output folder name to a function of the stored distinct
    rows of the touched months; its result (with a ``month`` column) replaces
    those months in the output.
    """
    store = DistinctIncidentStore(spark, f"{job_root}/distinct")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            months = store.add(batch)
            if derive:
                touched = store.read(months).persist()
                try:
                    for name, fn in derive.items():
                        replace_months(fn(touched), f"{job_root}/{name}")
                finally:
                    touched.unpersist()
        finally:
            batch.unpersist()

    query = (source.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{job_root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


STORE_LAYOUT = "by-month"


def job_root(spark: SparkSession, name: str, data_dir: str, table: str = "incidents") -> str:
    """Outputs and checkpoint of one job over one input, under the shared root.

    New files of the feed are added to what is there. Once a file that was read has changed or
    gone, its old rows could not be taken out again, so the job starts anew in another
    folder. The store layout is part of the path, so a changed layout never reads or
    extends state written in an older one.
    """
    base = f"{checkpoint_root(spark)}/tsforge/{name}/{source_tag(data_dir)}-{STORE_LAYOUT}"
    files = data_files(spark, f"{data_dir}/{table}*.parquet")
    versions = sorted(int(v) for v in list_dir(spark, base) if v.isdigit())
    known: set[tuple[str, int, int]] = set()
    if versions and path_exists(spark, f"{base}/{versions[-1]}/files"):
        known = {tuple(r) for r in spark.read.parquet(f"{base}/{versions[-1]}/files").toLocalIterator()}
    root = f"{base}/{versions[-1] if known and known <= files else len(versions)}"
    if known and known <= files:
        files = files - known
    if files:
        spark.createDataFrame(sorted(files), "name string, size long, time long").write.mode("append").parquet(f"{root}/files")
    return root


HOURLY_COLUMNS = ["city_id", "hour", "n_incidents", *INCIDENT_MEASURES]


def stream_incident_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only copy of the feed read as a stream, each distinct row once."""
    root = job_root(spark, "stream_incident_dedupe", data_dir)
    run_stream(spark, incident_stream(spark, data_dir), root, {})
    return spark.read.parquet(f"{root}/distinct").select(*INCIDENT_COLUMNS)


def stream_hourly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts and means per city maintained from the feed as a stream."""
    root = job_root(spark, "stream_hourly_incident_counts", data_dir)
    run_stream(spark, incident_stream(spark, data_dir), root, {"hourly": hourly_counts})
    return spark.read.parquet(f"{root}/hourly").select(*HOURLY_COLUMNS)


def late_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.coalesce(late_flag(), F.lit(False)))


def stream_late_incident_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly counts of on-time rows; rows arriving more than 24 hours
    after their hour ended go to the ``late`` output instead."""
    root = job_root(spark, "stream_late_incident_quarantine", data_dir)
    run_stream(spark, incident_stream(spark, data_dir), root, {"hourly": on_time_counts, "late": late_rows})
    return spark.read.parquet(f"{root}/hourly").select(
        "city_id", "hour", "n_on_time", "n_late", *INCIDENT_MEASURES)


_MEANS_SQL = ", ".join(f"avg(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) AS {m}" for m in INCIDENT_MEASURES)

# Distinct feed rows: what the streamed clean copy holds once the feed is read.
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM incidents"

# Hourly counts and means per city and observed hour over the distinct rows.
OBSERVED_HOURLY_SQL = f"""
SELECT city_id, substr(incident_date, 1, 13) AS hour, CAST(count(*) AS BIGINT) AS n_incidents, {_MEANS_SQL}
FROM (SELECT DISTINCT * FROM incidents) GROUP BY 1, 2
"""

_ON_TIME_SQL = ("ingested_at <= strptime(substr(incident_date, 1, 13), '%Y-%m-%d %H') "
                f"+ INTERVAL {LATE_AFTER_HOURS + 1} HOUR")

# Hourly on-time and late counts per city, with means over on-time rows.
ON_TIME_HOURLY_SQL = f"""
SELECT city_id, substr(incident_date, 1, 13) AS hour,
  CAST(count(*) FILTER (WHERE {_ON_TIME_SQL}) AS BIGINT) AS n_on_time,
  CAST(count(*) FILTER (WHERE NOT ({_ON_TIME_SQL})) AS BIGINT) AS n_late,
  {", ".join(f"avg(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) FILTER (WHERE {_ON_TIME_SQL}) AS {m}" for m in INCIDENT_MEASURES)}
FROM (SELECT DISTINCT * FROM incidents) GROUP BY 1, 2
"""

# Distinct rows that arrived more than 24 hours after their hour ended.
LATE_ROWS_SQL = f"SELECT * FROM (SELECT DISTINCT * FROM incidents) WHERE NOT ({_ON_TIME_SQL})"
