import pytest

from tests.compare import assert_same
from tsforge.plans import temperature as t
from tsforge.sources import validated as v


@pytest.mark.parametrize("job,sql", [
    (t.temperature_complete_cases, t.COMPLETE_CASES_SQL),
    (t.temperature_row_positions, t.ROW_POSITIONS_SQL),
    (t.temperature_repeated_rows, t.REPEATED_ROWS_SQL),
    (t.temperature_missing_months, t.MISSING_MONTHS_SQL),
    (t.temperature_edge_means, t.EDGE_MEANS_SQL),
    (t.temperature_box_stats, t.TEMPERATURE_BOX_STATS_SQL),
    (t.temperature_series_long, t.SERIES_LONG_SQL),
    (t.temperature_validation_split, t.VALIDATION_SPLIT_SQL),
    (t.temperature_expanding_folds, t.EXPANDING_FOLDS_SQL),
    (t.temperature_profile_report, t.TEMPERATURE_PROFILE_SQL),
    (v.read_temperature_records, v.VALID_TEMPERATURES_SQL),
    (v.read_incidents_validated, v.VALID_INCIDENTS_SQL),
])
def test_temperature_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_validated_reads_partition_input(spark, odd):
    from tsforge.sources.tables import read_table
    n_in = read_table(spark, odd, "incidents").count()
    v.read_incidents_validated(spark, odd)
    from tsforge.session import source_tag
    stored = spark.read.parquet(spark.conf.get("spark.checkpoint.dir") + f"/tsforge/incidents_validated/{source_tag(odd)}")
    assert stored.count() == n_in


def test_validated_incidents_quarantine_bad_rows(spark):
    import datetime as dt
    from tsforge.sources.tables import CITIES_SCHEMA, INCIDENTS_SCHEMA
    ts = dt.datetime(2023, 1, 1)
    rows = [(1, 10, "2023-02-30 10:00:00", None, None, float("nan"), None, None, None, None, None, None, ts),
            (2, 10, "2023-01-01 24:00", None, None, None, None, None, None, None, None, None, ts),
            (3, 99, "2023-01-01 05:00", None, None, None, None, None, None, None, None, None, ts),
            (4, 10, "2023-01-01 05:59:59.5", None, None, float("nan"), None, None, None, None, None, None, ts)]
    inc = spark.createDataFrame(rows, INCIDENTS_SCHEMA)
    cities = spark.createDataFrame([(10, "a", "r", 0.0, 0.0, 1, "Europe/Lisbon")], CITIES_SCHEMA)
    tagged = {r.incident_id: r for r in v.tag_incidents(inc, cities).collect()}
    assert tagged[1].reason == "bad_incident_date"
    assert tagged[2].reason == "bad_incident_date"
    assert tagged[3].reason == "unknown_city"
    assert tagged[4].reason == "" and tagged[4].length_in_meters is None
    assert tagged[4].incident_hour == dt.datetime(2023, 1, 1, 5)


def test_positions_blocked_equal_plain(spark, sf001):
    from pyspark.sql import functions as F
    from tsforge.operators.series import with_position
    from tsforge.sources.tables import read_temperatures
    temps = read_temperatures(spark, sf001).select("station_id", "dt")
    a = with_position(temps, ["station_id"], ["dt"], block=F.year("dt"))
    b = with_position(temps, ["station_id"], ["dt"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
