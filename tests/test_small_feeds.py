"""Jobs over small incident feeds that the tests make up."""

import datetime as dt

import pytest

from tsforge.operators.profile import exact_quantiles
from tsforge.plans import hourly, profiling
from tsforge.sources.tables import INCIDENTS_SCHEMA
from tsforge.streaming import incidents as streams


def row(key, city, date, category="Jam", roads=None, to_road=None, delay=None, length=None):
    return (key, city, date, None, category, length, delay, None, None, None, to_road, roads, dt.datetime(2023, 6, 1))


@pytest.fixture
def feed(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, INCIDENTS_SCHEMA).write.parquet(str(tmp_path / "incidents.parquet"))
        return str(tmp_path)
    return write


def test_category_shares(spark, feed):
    same = row(1, 7, "2023-01-02 08:00", roads="N1")
    path = feed([same, same, row(2, 7, "2023-01-02 08:00"), row(3, 7, "2023-01-02 08:00", "jam"), row(4, 7, "2023-01-02 08:00", None),
                 row(5, 8, "2023-01-02 08:00", None)])
    got = {(r.city_id, r.category): (r.n, round(r.pct, 6), r.n_without_road) for r in profiling.incident_category_shares(spark, path).collect()}
    assert got == {(7, "Jam"): (2, 66.666667, 1), (7, "jam"): (1, 33.333333, 1)}


def test_road_ranking(spark, feed):
    path = feed([row(1, 7, "2023-01-02 08:00", roads="N14, N14,A3", delay=5.0, length=float("nan")), row(2, 7, "2023-01-02 08:00", roads=" ,"),
                 row(3, 7, "2023-01-02 08:00", to_road="by N14 (x)", delay=2.0, length=4.0), row(4, 7, "2023-01-02 08:00", roads="n14"),
                 row(5, 7, "2023-01-02 08:00")])
    got = {tuple(r) for r in profiling.road_incident_ranking(spark, path).collect()}
    assert got == {(7, "N14", 2, 1, 7.0, 4.0, 1), (7, "A3", 1, 0, 5.0, None, 2), (7, "n14", 1, 0, None, None, 2)}


def test_weekday_profile_counts_empty_hours(spark, feed):
    path = feed([row(i, 7, "2023-01-02 08:30") for i in range(3)] + [row(9, 7, "2023-01-16 08:10:00.5")])
    got = {(r.weekday, r.hour_of_day): (r.n_hours, r.n_incidents, r.mean_incidents) for r in hourly.hourly_weekday_profile(spark, path).collect()}
    assert got[1, 8] == (3, 4, pytest.approx(4 / 3)) and got[7, 23] == (2, 0, 0.0)
    assert len(got) == 168 and sum(n for n, _, _ in got.values()) == 14 * 24 + 1


def test_calendar_does_not_depend_on_the_session_zone(spark, feed):
    path = feed([row(1, 7, "2023-03-25 22:00"), row(2, 7, "2023-03-26 01:30"), row(3, 7, "2023-10-29 03:00")])
    want = hourly.hourly_calendar_per_city(spark, path).collect()
    spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
    try:
        got = hourly.hourly_calendar_per_city(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(got) == sorted(want)
    assert len({r.hour for r in got}) == len(got) == 5214


def test_streams_read_folders_of_part_files(spark, feed):
    path = feed([row(i // 2, 7, f"2023-0{1 + i % 3}-02 08:00") for i in range(40)])
    jobs = [streams.stream_incident_dedupe, streams.stream_hourly_incident_counts, streams.stream_late_incident_quarantine]
    assert [job(spark, path).count() for job in jobs] == [40, 3, 3]


def test_quantiles_do_not_depend_on_reused_exchanges(spark):
    rows = spark.range(60000).selectExpr("id % 3 AS g", "double(hash(id)) AS value").repartition(16)
    want = exact_quantiles(rows, ["g"]).collect()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(exact_quantiles(rows, ["g"]).collect()) == sorted(want)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    values = sorted(r.value for r in rows.where("g = 0").collect())
    assert next(r.q50 for r in want if r.g == 0) == (values[9999] + values[10000]) / 2
