import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tsforge.operators.resample import hourly_series
from tsforge.plans import hourly
from tsforge.sources.tables import INCIDENTS_SCHEMA


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hourly_series_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(hourly.city_hourly_series(spark, data), hourly.HOURLY_SERIES_PER_CITY_SQL, data)


def test_etl_writes_tables_and_matches_sql(spark, sf001):
    df = hourly.incident_hourly_etl(spark, sf001)
    assert_same(df, hourly.HOURLY_SERIES_PER_CITY_SQL, sf001)
    first = df.count()
    # a rerun replaces the earlier output instead of appending to it
    assert hourly.incident_hourly_etl(spark, sf001).count() == first


def test_whole_feed_series(spark, odd):
    assert_same(hourly.feed_hourly_series(spark, odd), hourly.HOURLY_SERIES_WHOLE_FEED_SQL, odd)


def test_calendar_and_null_means(spark, odd):
    assert_same(hourly.hourly_calendar_per_city(spark, odd), hourly.HOURLY_CALENDAR_SQL, odd)
    assert_same(hourly.hourly_series_null_means(spark, odd), hourly.HOURLY_SERIES_NULL_MEANS_SQL, odd)


def test_exact_copies(spark, odd):
    df = hourly.incident_exact_dedupe(spark, odd)
    assert_same(df, hourly.EXACT_COPIES_SQL, odd)
    total = df.agg(F.sum("copies")).first()[0]
    assert total == spark.read.parquet(f"{odd}/incidents.parquet").count()


def _row(i, date, length=None, city=1):
    return (i, city, date, "Major", "Jam", length, 10.0, 41.5, -8.4, "a", "b", None,
            dt.datetime(2023, 1, 1, 12))


def test_gap_fill_hand_case(spark):
    # copies of one event count once; the empty hour between is filled with 0
    rows = [_row(1, "2023-01-01 10:05:00", 5.0), _row(1, "2023-01-01 10:05:00", 5.0),
            _row(2, "2023-01-01 10:40", float("nan")), _row(3, "2023-01-01 12:00:00.123456", 7.0),
            _row(9, "2023-01-01 11:00:00", 1.0, city=2)]
    df = spark.createDataFrame(rows, INCIDENTS_SCHEMA)
    out = hourly_series(df, keys=["city_id"], test_hours=1).orderBy("city_id", "pos").collect()
    assert [(r.city_id, r.hour, r.n_incidents, r.length_in_meters, r.role) for r in out] == [
        (1, "2023-01-01 10", 2, 5.0, "train"),
        (1, "2023-01-01 11", 0, 0.0, "train"),
        (1, "2023-01-01 12", 1, 7.0, "test"),
        (2, "2023-01-01 11", 1, 1.0, "test"),
    ]


def test_empty_input(spark):
    df = spark.createDataFrame([], INCIDENTS_SCHEMA)
    assert hourly_series(df, keys=["city_id"]).count() == 0
