"""Keep an hourly per-city table current as batches of the feed arrive.

Batches are cut by ``ingested_at``: a first load of everything ingested before a
cut-off, then one batch per later calendar day, applied in order. The rows of all
waiting batches go to the distinct-row store of :mod:`tsforge.streaming.incidents`
in one pass, where rows never seen before are appended, and are counted once per
batch, city and hour. Each batch is then merged from these small counts: the hourly
rows of the incident months it touches are added up anew, without the batches that
still wait, and replaced. Re-applying a batch appends nothing and adds up the same
counts, so it changes nothing. A marker per applied batch, with its number of rows,
lets a stopped run resume at the first unapplied batch; a day that has received more
rows since is applied again.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.functions.scalar import hour_key
from tsforge.session import list_dir, touch
from tsforge.sources.tables import INCIDENT_MEASURES, nan_to_null, read_incidents
from tsforge.streaming.incidents import DistinctIncidentStore, hourly_counts, job_root, replace_months

FIRST_LOAD_BEFORE = "2023-07-01"
INITIAL_BATCH = "0000-initial"


def batch_id(cutoff: str = FIRST_LOAD_BEFORE) -> F.Column:
    """'0000-initial' for rows ingested before ``cutoff``, else the ingestion date."""
    day = F.date_format("ingested_at", "yyyy-MM-dd")
    return F.when(F.col("ingested_at") < F.to_timestamp_ntz(F.lit(cutoff)), F.lit(INITIAL_BATCH)).otherwise(day)


class HourlyUpsertTable:
    """An hourly table per city and hour, with the distinct rows behind it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = DistinctIncidentStore(spark, f"{root}/distinct")
        self.hourly_path = f"{root}/hourly"
        self.applied_path = f"{root}/applied"

    def applied(self) -> set[str]:
        return set(list_dir(self.spark, self.applied_path))

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        """Merge one batch: append unseen rows, recompute the touched months."""
        batch = batch.persist()
        try:
            months = self.store.add(batch)
            replace_months(hourly_counts(self.store.read(months)), self.hourly_path)
        finally:
            batch.unpersist()
        touch(self.spark, f"{self.applied_path}/{batch_name}")

    def count_batches(self, rows: DataFrame, cutoff: str) -> DataFrame:
        """Store ``rows`` and return the counts and sums of every batch in the months they touch."""
        months = self.store.add(rows)
        counts = (self.store.read(months).groupBy("month", batch_id(cutoff).alias("batch"), "city_id", hour_key("incident_date").alias("hour"))
                  .agg(F.count("*").alias("n_incidents"),
                       *[F.sum(nan_to_null(m)).alias(m) for m in INCIDENT_MEASURES],
                       *[F.count(nan_to_null(m)).alias(f"n_{m}") for m in INCIDENT_MEASURES]))
        path = f"{self.root}/counts/{uuid.uuid4().hex}"
        counts.repartition("month", "city_id").write.partitionBy("month").parquet(path)
        return self.spark.read.schema(counts.schema).parquet(path)

    def merge(self, counts: DataFrame, batch_name: str) -> None:
        """Replace the hourly rows of the months in ``counts`` by their sums."""
        hours = counts.groupBy("month", "city_id", "hour").agg(
            F.sum("n_incidents").alias("n_incidents"),
            *[(F.sum(m) / F.sum(f"n_{m}")).alias(m) for m in INCIDENT_MEASURES])
        (hours.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.hourly_path))
        touch(self.spark, f"{self.applied_path}/{batch_name}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.hourly_path).select(
            "city_id", "hour", "n_incidents", *INCIDENT_MEASURES)


def apply_feed_in_batches(spark: SparkSession, feed: DataFrame, table: HourlyUpsertTable,
                          cutoff: str = FIRST_LOAD_BEFORE) -> list[str]:
    """Apply every not yet applied batch of ``feed`` in order; return those applied."""
    sizes = feed.groupBy(batch_id(cutoff).alias("name")).count().where("name is not null").orderBy("name").collect()
    done = table.applied()
    markers = {name: f"{name}_{rows}" for name, rows in sizes if f"{name}_{rows}" not in done}
    if not markers:
        return []
    names = list(markers)
    rows = feed.where(batch_id(cutoff).isin(names))
    if names[0] != INITIAL_BATCH:
        rows = rows.where(F.col("ingested_at") >= F.to_timestamp_ntz(F.lit(names[0])))  # reaches the scan
    counts = table.count_batches(rows, cutoff)
    months = defaultdict(list)
    for name, month in counts.where(F.col("batch").isin(names)).select("batch", "month").distinct().collect():
        months[name].append(month)
    # rows of a day that was applied before are never taken out again
    waiting = set(names) - {marker.rsplit("_", 1)[0] for marker in done}
    for name in names:
        waiting.discard(name)
        table.merge(counts.where(F.col("month").isin(months[name]) & ~F.col("batch").isin(sorted(waiting))), markers[name])
    return names


def hourly_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-city table kept current by merging the feed's daily batches."""
    table = HourlyUpsertTable(spark, job_root(spark, "hourly_series_upsert", data_dir))
    apply_feed_in_batches(spark, read_incidents(spark, data_dir), table)
    return table.read()
