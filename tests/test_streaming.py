import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tsforge.sources.tables import INCIDENT_COLUMNS, INCIDENT_MEASURES, INCIDENTS_SCHEMA
from tsforge.streaming import incidents as si
from tsforge.streaming.upsert import HourlyUpsertTable, apply_feed_in_batches

HOURLY_OBSERVED_SQL = si.OBSERVED_HOURLY_SQL
LATE_SQL = si.ON_TIME_HOURLY_SQL


def test_stream_dedupe_and_restart(spark, odd):
    out = si.stream_incident_dedupe(spark, odd)
    assert_same(out, si.DISTINCT_ROWS_SQL, odd)
    n = out.count()
    # a restart from the checkpoint emits nothing new
    assert si.stream_incident_dedupe(spark, odd).count() == n


def test_stream_hourly_counts_match_batch(spark, odd):
    assert_same(si.stream_hourly_incident_counts(spark, odd), HOURLY_OBSERVED_SQL, odd)


def test_stream_late_quarantine_matches_batch(spark, odd):
    assert_same(si.stream_late_incident_quarantine(spark, odd), LATE_SQL, odd)
    root = si.job_root(spark, "stream_late_incident_quarantine", odd)
    late = spark.read.parquet(f"{root}/late")
    assert_same(late.select(*INCIDENT_COLUMNS), si.LATE_ROWS_SQL, odd)


def test_many_micro_batches_with_repeats_across_them(spark, odd, tmp_path):
    # the odd feed cut into files by arrival order; every copy of some rows is also
    # placed in a later file, so repeats cross micro-batches
    feed = spark.read.schema(INCIDENTS_SCHEMA).parquet(f"{odd}/incidents.parquet")
    src = tmp_path / "feed"
    parts = feed.withColumn("_part", F.pmod(F.col("incident_id"), F.lit(4)))
    for i in range(4):
        chunk = parts.where(F.col("_part") == i).drop("_part")
        if i > 0:
            chunk = chunk.unionByName(parts.where(F.col("_part") == i - 1).drop("_part").limit(200))
        chunk.coalesce(1).write.parquet(str(src / f"part{i}"))
        import glob
        import shutil
        f = glob.glob(str(src / f"part{i}" / "*.parquet"))[0]
        shutil.copy(f, str(src / f"incidents_{i}.parquet"))
    root = str(tmp_path / "job")
    stream = si.incident_stream(spark, str(src), max_files_per_trigger=1)
    si.run_stream(spark, stream, root, {"hourly": si.hourly_counts})
    got = spark.read.parquet(f"{root}/hourly").select("city_id", "hour", "n_incidents", *INCIDENT_MEASURES)
    assert_same(got, HOURLY_OBSERVED_SQL, odd)


def test_upsert_is_idempotent_and_resumes(spark, tmp_path):
    ts = dt.datetime
    rows = [(1, 5, "2023-06-30 10:00:00", None, None, 1.0, 2.0, 3.0, 4.0, None, None, None, ts(2023, 6, 30, 11)),
            (1, 5, "2023-06-30 10:00:00", None, None, 1.0, 2.0, 3.0, 4.0, None, None, None, ts(2023, 6, 30, 11)),
            (2, 5, "2023-06-30 10:30", None, None, 3.0, None, 3.0, 4.0, None, None, None, ts(2023, 7, 2, 9)),
            (3, 6, "2023-07-02 01:00", None, None, float("nan"), 1.0, 3.0, 4.0, None, None, None, ts(2023, 7, 2, 9))]
    feed = spark.createDataFrame(rows, INCIDENTS_SCHEMA)
    table = HourlyUpsertTable(spark, str(tmp_path / "u"))
    first = apply_feed_in_batches(spark, feed.where("incident_id < 2"), table)
    assert first == ["0000-initial"]
    # resuming applies only the later batch
    assert apply_feed_in_batches(spark, feed, table) == ["2023-07-02"]
    # applying the same batch again changes nothing
    table.apply(feed.where("incident_id = 2"), "again")
    got = {(r.city_id, r.hour): (r.n_incidents, r.length_in_meters) for r in table.read().collect()}
    assert got == {(5, "2023-06-30 10"): (2, 2.0), (6, "2023-07-02 01"): (1, None)}


def test_upsert_query_matches_batch_aggregate(spark, sf0001):
    from tsforge.streaming.upsert import hourly_series_upsert
    assert_same(hourly_series_upsert(spark, sf0001), HOURLY_OBSERVED_SQL, sf0001)


def late_row(i, hour):
    """A made-up incident that the feed received on 2 July."""
    return (i, 5, hour, None, None, 9.0, 2.0, 3.0, 4.0, None, None, None, dt.datetime(2023, 7, 2, 9))


def test_rows_added_to_an_applied_day_are_merged(spark, tmp_path):
    from tsforge.streaming.upsert import hourly_series_upsert
    folder, path = str(tmp_path), str(tmp_path / "incidents.parquet")
    feed = spark.createDataFrame([late_row(i, f"2023-06-30 1{i}:00") for i in range(6)], INCIDENTS_SCHEMA)
    feed.where("incident_id < 3").write.parquet(path)
    assert hourly_series_upsert(spark, folder).count() == 3
    feed.where("incident_id >= 2").write.mode("append").parquet(path)
    assert hourly_series_upsert(spark, folder).where("n_incidents = 1").count() == 6


@pytest.mark.parametrize("job", ["stream_incident_dedupe", "hourly_series_upsert"])
def test_rewritten_feed_is_read_anew(spark, tmp_path, job):
    from tsforge.streaming import upsert
    run = getattr(upsert if job == "hourly_series_upsert" else si, job)
    folder, path = str(tmp_path), str(tmp_path / "incidents.parquet")
    feed = spark.createDataFrame([late_row(i, f"2023-06-30 1{i}:00") for i in range(8)], INCIDENTS_SCHEMA)
    feed.where("incident_id < 3").write.parquet(path)
    assert run(spark, folder).count() == 3 == run(spark, folder).count()
    feed.where("incident_id >= 3").write.mode("overwrite").parquet(path)
    assert run(spark, folder).count() == 5


def test_daily_batches_are_stored_in_one_pass_and_merged_one_by_one(spark, tmp_path, monkeypatch):
    from tsforge.streaming import upsert
    # made-up incidents, two of every day's three in the same hour; the feed received them on that day
    rows = [(i, 5, f"2023-07-0{1 + i // 6} 1{i % 3 // 2}:00:00", None, None, float(i), None, 3.0, 4.0, None, None, None,
             dt.datetime(2023, 7, 1 + i // 3, 9)) for i in range(12)]
    feed, passes = spark.createDataFrame(rows + rows[:4], INCIDENTS_SCHEMA), []
    add, table = si.DistinctIncidentStore.add, HourlyUpsertTable(spark, str(tmp_path / "u"))
    monkeypatch.setattr(si.DistinctIncidentStore, "add", lambda self, batch: passes.append(1) or add(self, batch))

    def found():
        return {r.hour: (r.n_incidents, r.length_in_meters) for r in table.read().collect()}

    def stop(spark, path):
        touch(spark, path)
        if "2023-07-03" in path:
            raise InterruptedError

    touch = upsert.touch
    monkeypatch.setattr(upsert, "touch", stop)
    with pytest.raises(InterruptedError):
        apply_feed_in_batches(spark, feed, table)
    # the rows of 4 July are stored, but not merged yet
    assert len(passes) == 1 and found() == {
        "2023-07-01 10": (4, 2.0), "2023-07-01 11": (2, 3.5), "2023-07-02 10": (2, 6.5), "2023-07-02 11": (1, 8.0)}
    monkeypatch.setattr(upsert, "touch", touch)
    assert apply_feed_in_batches(spark, feed, table) == ["2023-07-04"]
    assert found()["2023-07-02 10"] == (4, 8.0) and found()["2023-07-02 11"] == (2, 9.5)
